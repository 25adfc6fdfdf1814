-- What is offered at each treated stage.
-- uses: assignment_auditable, payment_info
SELECT phase, branch_code, strata, count(route_code) AS n_routes,
    count(route_code) FILTER (payment_value IS NULL) AS n_unpriced,
    coalesce(string_agg(route_code, ', ' ORDER BY route_code), '') AS route_codes,
    coalesce(sum(paid_seats) FILTER (payment_value IS NOT NULL), 0)::BIGINT AS total_seats,
    coalesce(sum(payment_value), 0) AS total_payment
FROM assignment_auditable LEFT JOIN (
    SELECT DISTINCT phase, branch_code, route_code, paid_seats, payment_value FROM payment_info
    WHERE route_code IS NOT NULL
) USING (phase, branch_code)
WHERE "group" = 'Treatment' GROUP BY ALL
