-- The published hourly files as they read back.
-- uses: flat_route_hourly, linked_route_hourly
WITH published AS (
    SELECT 'phase2' AS phase, * FROM flat_route_hourly
    UNION ALL BY NAME
    SELECT 'phase3' AS phase, route_code AS route_code_2, route_name AS route_name_2, * REPLACE (try_cast(
        regexp_extract(list_max(string_split(trim(route_fare, ' '), '-')), '^ *([0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE
    ) AS route_fare)
    FROM linked_route_hourly
)
SELECT phase, nullif(regexp_replace(trim(COLUMNS([
        'park_name', 'branch_code', 'stage', 'route_code', 'route_name', 'route_code_2', 'route_name_2', 'strata',
        'treat_route', 'treatment_window'
    ]), ' '), '^NA$', ''), ''),
    start_hour, n_obs, oaf, iqr_oaf, p25_oaf, p50_oaf, p75_oaf, route_fare, tstart, tend
FROM published
