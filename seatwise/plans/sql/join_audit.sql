-- Matched and unmatched rows of each join.
-- uses: eligible_routes, stats_prepare
WITH l AS (
    SELECT phase || '_statistics' AS join_name, route_code AS k FROM eligible_routes
    UNION ALL SELECT 'phase3_stages', branch_code FROM included_routes
), r AS (
    SELECT phase || '_statistics' AS join_name, route_code AS k FROM stats_prepare
    UNION ALL SELECT 'phase3_stages', branch_code FROM active_stages
), matches AS (
    SELECT join_name,
        (SELECT count(*) FROM r WHERE r.join_name = l.join_name AND r.k IS NOT DISTINCT FROM l.k) AS of_left
    FROM l
    UNION ALL BY NAME
    SELECT join_name,
        (SELECT count(*) FROM l WHERE r.join_name = l.join_name AND r.k IS NOT DISTINCT FROM l.k) AS of_right
    FROM r
)
SELECT join_name, count(of_left) AS left_rows, count(of_right) AS right_rows,
    count(*) FILTER (of_left = 0) AS left_only, count(*) FILTER (of_right = 0) AS right_only,
    coalesce(sum(of_left), 0)::BIGINT AS matched_pairs,
    matched_pairs + IF(join_name = 'phase3_stages', left_only, 0) AS output_rows,
    coalesce(max(of_left), 0) AS max_fanout
FROM unnest(['phase2_statistics', 'phase3_statistics', 'phase3_stages']) j(join_name)
LEFT JOIN matches USING (join_name) GROUP BY join_name
