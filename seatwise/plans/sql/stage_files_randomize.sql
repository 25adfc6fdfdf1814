-- The groups of the stages in the CSV lists.
-- uses: stage_csv_scan
WITH units AS (
    FROM (SELECT DISTINCT * EXCLUDE (file_id) FROM stage_csv_scan WHERE branch_code IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY phase, branch_code) = 1
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY phase, strata) AS stratum_size,
        row_number() OVER (
            PARTITION BY phase, strata ORDER BY md5(concat_ws('|', '4982392|unit', phase, branch_code))
        ) AS draw_rank,
        md5(concat_ws('|', '4982392|coin', phase, strata))[1] <= '7' AS heads
    FROM units
)
SELECT * EXCLUDE (draw_rank, heads),
    IF(draw_rank <= stratum_size // 2 + IF(heads, stratum_size % 2, 0), 'Treatment', 'Control') AS "group"
FROM ranked
