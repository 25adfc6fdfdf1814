-- Pairs of stages with neighbouring headways.
-- uses: stage_baseline
SELECT phase, taxi_park, strata, (row_number() OVER ordered + 1) // 2 AS pair_no,
    branch_code AS first_code, lead(branch_code) OVER ordered AS second_code,
    headway AS first_headway, lead(headway) OVER ordered AS second_headway
FROM stage_baseline WHERE headway IS NOT NULL
WINDOW ordered AS (PARTITION BY phase, taxi_park, strata ORDER BY round(headway, 6), branch_code)
QUALIFY row_number() OVER ordered % 2 = 1
