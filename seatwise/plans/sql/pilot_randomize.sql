-- The pilot's groups.
WITH units AS (
    FROM (SELECT DISTINCT stage, stratum FROM pilot_strata WHERE stage IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY stage) = 1
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY stratum) AS stratum_size,
        row_number() OVER (PARTITION BY stratum ORDER BY md5('4982392|unit|' || stage), stage) AS draw_rank
    FROM units
)
SELECT stage, stratum, stratum_size, IF(stratum IN ('A', 'B'), stratum_size // 2, 0) AS stratum_treated,
    IF(draw_rank <= stratum_treated, 'Treatment', 'Control') AS "group"
FROM ranked
