-- The stages to randomize, in the published order.
-- uses: flat_roster_prepare, linked_roster_prepare
SELECT phase, row_number() OVER (PARTITION BY phase ORDER BY strata, taxi_park, branch_code, stage) AS position,
    taxi_park, stage, branch_code, strata
FROM (
    SELECT 'phase2' AS phase, taxi_park, stage, branch_code, strata FROM flat_roster_prepare
    UNION
    SELECT 'phase3', park_name, stage, branch_code, strata FROM linked_roster_prepare
)
