-- Fares on the least-squares line over route length.
-- uses: fare_parse
WITH described AS (
    SELECT replace(lower(route_code), '-', '_') AS route_code,
        max(try_cast(regexp_extract(route_length, '^ *([0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)) AS length_km,
        max(top_fare) AS fare
    FROM route_list LEFT JOIN fare_parse ON phase = 'phase3' AND fare_text = fares
    WHERE route_code IS NOT NULL GROUP BY 1
), fitted AS (
    SELECT *, regr_intercept(fare, length_km) OVER () + regr_slope(fare, length_km) OVER () * length_km AS on_line
    FROM described
)
SELECT route_code, length_km, fare, IF(isfinite(on_line), on_line, NULL) AS expected_fare,
    IF(expected_fare > 0, fare / expected_fare, NULL) AS fare_ratio
FROM fitted
