-- Seats and cost per priced route, labelled for the letters.
-- uses: priced_hours
WITH codes AS (
    SELECT phase, route_code, IF(count(h.max_route_fare) = count(*), max(h.max_route_fare), NULL) AS max_route_fare,
        round_even(round(avg(calculated_payments), 9), 0)::BIGINT AS paid_seats
    FROM priced_hours h GROUP BY ALL
), targets AS (
    SELECT DISTINCT phase, park_name, branch_code, stage, strata, route_code, route_name, tstart, tend,
        target_freq_route
    FROM priced_hours
)
SELECT t.* REPLACE (regexp_replace(stage, '^[0-9]*: ', '') AS stage, tstart || ':00' AS tstart, tend || ':00' AS tend),
    max_route_fare, paid_seats, paid_seats * max_route_fare AS payment_value
FROM targets t JOIN codes c ON t.phase = c.phase AND t.route_code IS NOT DISTINCT FROM c.route_code
