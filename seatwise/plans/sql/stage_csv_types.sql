-- The apparent type of each stage file's columns.
-- uses: stage_csv_scan
WITH counted AS (
    SELECT file_id, phase, column_name, count(cell) AS n_values, count(c.file_id) - count(cell) AS n_missing,
        bool_and(regexp_full_match(cell, '-?(0|[1-9][0-9]*)(\.[0-9]+)?')) AS numbers
    FROM (SELECT *, unnest(['taxi_park', 'stage', 'branch_code', 'strata']) AS column_name FROM stage_files)
    LEFT JOIN (
        FROM stage_csv_scan UNPIVOT INCLUDE NULLS (cell FOR column_name IN (taxi_park, stage, branch_code, strata))
    ) c USING (file_id, phase, column_name)
    GROUP BY ALL
)
SELECT file_id, column_name, n_values, n_missing,
    CASE numbers WHEN true THEN 'number' WHEN false THEN 'text' ELSE 'empty' END AS file_type,
    CASE bool_and(numbers) OVER (PARTITION BY phase, column_name)
        WHEN true THEN 'number' WHEN false THEN 'text' ELSE 'empty' END AS phase_type
FROM counted
