-- The stages that can be randomized.
-- uses: stage_strata
SELECT * EXCLUDE (position) FROM stage_strata WHERE branch_code IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY phase, branch_code) = 1
