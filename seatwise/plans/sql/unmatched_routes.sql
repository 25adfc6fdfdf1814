-- Codes that only the rosters, or only the statistics, have.
WITH listed AS (
    SELECT 'phase2' AS phase, route_code, bool_or(treat_route <> 'No') AS eligible, count(*) AS n_rows
    FROM route_roster WHERE route_code IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'phase3', replace(lower(route_code), '-', '_'), bool_or(final_ish_decision_for_stage_meetings = 'include'),
        count(*)
    FROM route_list WHERE route_code IS NOT NULL GROUP BY 2
), observed AS (
    SELECT phase, route_code, count(*) AS n_rows FROM hourly_stats WHERE route_code IS NOT NULL GROUP BY ALL
)
SELECT phase, route_code, 'roster_only' AS side, n_rows FROM listed ANTI JOIN observed USING (phase, route_code)
WHERE eligible
UNION ALL
SELECT phase, route_code, 'survey_only', n_rows FROM observed ANTI JOIN listed USING (phase, route_code)
