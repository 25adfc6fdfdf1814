-- Seats and cost under each alternative pricing rule.
-- uses: priced_hours
WITH rules AS (
    FROM unnest(['phase2', 'phase3']) a(phase), unnest([1.5, 2, 3]::DOUBLE[]) b(divisor), unnest([1, 5, 10]) c(step),
        unnest([14, 18]) d(capacity)
), hours AS (
    SELECT *,
        IF(overridden, target_freq_route, round_even(round(mean_headway / divisor / step, 9), 0) * step) AS target
    FROM priced_hours JOIN rules USING (phase)
), codes AS (
    SELECT phase, divisor, step, capacity, route_code,
        IF(count(max_route_fare) = count(*), max(max_route_fare), NULL) AS fare,
        round_even(round(avg((p75_oaf - target) * (capacity / nullif(p75_oaf, 0))), 9), 0) AS seats
    FROM hours GROUP BY ALL
)
SELECT phase, divisor, step, capacity, count(seats * fare) AS n_priced,
    coalesce(sum(seats) FILTER (fare IS NOT NULL), 0)::BIGINT AS total_seats,
    coalesce(sum(seats * fare), 0) AS total_payment
FROM rules LEFT JOIN codes USING (phase, divisor, step, capacity) GROUP BY ALL
