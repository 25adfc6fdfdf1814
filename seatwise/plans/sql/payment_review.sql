-- The offers to check by hand.
-- uses: payment_info
WITH codes AS (
    SELECT phase, route_code, count(*) AS n_rows, min(p.paid_seats) AS paid_seats,
        min(p.payment_value) AS payment_value,
        bool_or(p.payment_value IS NULL) AS no_price,
        bool_or(p.paid_seats <= 0) AS no_seats,
        bool_or(target_freq_route IS NULL OR target_freq_route <= 0) AS no_target,
        count(DISTINCT [tstart, tend]) > 1 AS several_windows,
        count(DISTINCT [park_name, branch_code, stage, strata, route_name]) > 1 AS several_labels
    FROM payment_info p GROUP BY ALL
)
SELECT phase, route_code, issue, n_rows, paid_seats, payment_value
FROM codes UNPIVOT (applies FOR issue IN (no_price, no_seats, no_target, several_windows, several_labels))
WHERE applies
