-- Each accepted departure once for every randomized stage whose subsidy hours cover it.
-- uses: assignment_auditable, departure_ingest
WITH routes AS (
    SELECT 'phase2' AS phase, branch_code, route_code, tstart, tend FROM flat_roster_prepare
    UNION
    SELECT 'phase3', branch_code, route_code, tstart, tend FROM linked_roster_prepare
)
SELECT DISTINCT phase, branch_code, strata, "group", obs_id, survey_day, headway
FROM departure_ingest JOIN routes USING (phase, route_code) JOIN assignment_auditable USING (phase, branch_code)
WHERE tstart <= hr AND hr < tend
