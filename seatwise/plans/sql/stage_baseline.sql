-- The baseline measures of each unit.
-- uses: stage_units, merged_hourly
SELECT u.phase, u.branch_code, taxi_park, u.strata, count(DISTINCT route_code) AS n_routes,
    count(start_hour) AS n_hours, avg(oaf) AS headway, avg(max_route_fare) AS fare, avg(calculated_payments) AS seats
FROM stage_units u LEFT JOIN merged_hourly USING (phase, branch_code) GROUP BY ALL
