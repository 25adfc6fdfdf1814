-- Each listed route with its stage's status and stratum.
SELECT route_code, r.branch_code, final_ish_decision_for_stage_meetings AS decision, status, strata
FROM route_list r
LEFT JOIN (SELECT DISTINCT branch_code, status, strata FROM stage_roster) s
    ON r.branch_code IS NOT DISTINCT FROM s.branch_code
