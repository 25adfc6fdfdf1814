-- Repeated routes and stages.
-- uses: eligible_routes, stage_strata
SELECT phase, 'route' AS subject, route_code AS code, count(*) AS n_rows,
    count(DISTINCT [branch_code, route_fare, route_name, stage, strata, treatment_window]) AS n_versions,
    concat_ws(',',
        IF(count(DISTINCT [branch_code]) > 1, 'branch_code', NULL),
        IF(count(DISTINCT [route_fare]) > 1, 'route_fare', NULL),
        IF(count(DISTINCT [route_name]) > 1, 'route_name', NULL),
        IF(count(DISTINCT [stage]) > 1, 'stage', NULL),
        IF(count(DISTINCT [strata]) > 1, 'strata', NULL),
        IF(count(DISTINCT [treatment_window]) > 1, 'treatment_window', NULL)
    ) AS differing
FROM eligible_routes WHERE route_code IS NOT NULL GROUP BY phase, route_code HAVING count(*) > 1
UNION ALL
SELECT phase, 'stage', branch_code, count(*), count(DISTINCT [stage, strata, taxi_park]),
    concat_ws(',',
        IF(count(DISTINCT [stage]) > 1, 'stage', NULL),
        IF(count(DISTINCT [strata]) > 1, 'strata', NULL),
        IF(count(DISTINCT [taxi_park]) > 1, 'taxi_park', NULL)
    )
FROM stage_strata WHERE branch_code IS NOT NULL GROUP BY phase, branch_code HAVING count(*) > 1
