-- What each stage label is read as.
SELECT phase, stage, count(*) AS n_rows, regexp_extract(stage, '^(-*[0-9]+):', 1) AS branch_code,
    regexp_replace(stage, '^[0-9]*: ', '') AS stage_name
FROM hourly_stats GROUP BY phase, stage
