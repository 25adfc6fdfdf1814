-- Included routes with their active stages.
-- uses: active_stages, included_routes, window_parse
SELECT s.taxi_park AS park_name, r.branch_code, stage_code, s.stage, strata,
    final_ish_decision_for_stage_meetings AS treat_route, routes AS route_name, route_code, census_route_id,
    route_length, fares AS route_fare, nullif(final_time_window, 'NA') AS treatment_window, tstart, tend
FROM included_routes r
LEFT JOIN active_stages s ON r.branch_code IS NOT DISTINCT FROM s.branch_code
LEFT JOIN window_parse w ON w.phase = 'phase3' AND window_text = final_time_window
