-- The step at which each roster row drops out.
-- uses: active_stages, window_parse, stats_prepare
WITH prepared AS (
    SELECT 'phase2' AS phase, row_no, route_code, treat_route <> 'No' AS eligible, true AS staged, tstart, tend
    FROM (SELECT *, row_number() OVER () AS row_no FROM route_roster)
    LEFT JOIN window_parse w ON w.phase = 'phase2' AND window_text = final_treatment_window
    UNION ALL
    SELECT 'phase3', row_no, replace(lower(route_code), '-', '_'), final_ish_decision_for_stage_meetings = 'include',
        staged, tstart, tend
    FROM (SELECT *, row_number() OVER () AS row_no FROM route_list) r
    LEFT JOIN (SELECT *, true AS staged FROM active_stages) s ON r.branch_code IS NOT DISTINCT FROM s.branch_code
    LEFT JOIN window_parse w ON w.phase = 'phase3' AND window_text = final_time_window
), outcomes AS (
    SELECT p.phase, CASE
        WHEN p.phase = 'phase3' AND p.route_code IS NULL THEN 'no_code'
        WHEN eligible IS NOT true THEN 'ineligible'
        WHEN count(staged) = 0 THEN 'no_stage'
        WHEN bool_or(tstart < tend) IS NOT true THEN 'no_window'
        WHEN count(s.phase) = 0 THEN 'no_statistics'
        WHEN bool_or(tstart <= start_hour AND start_hour < tend) IS NOT true THEN 'no_hours'
        ELSE 'priced' END AS outcome
    FROM prepared p LEFT JOIN stats_prepare s ON p.phase = s.phase AND p.route_code IS NOT DISTINCT FROM s.route_code
    GROUP BY p.phase, row_no, p.route_code, eligible
)
SELECT phase, outcome, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY phase) AS share
FROM outcomes GROUP BY phase, outcome
