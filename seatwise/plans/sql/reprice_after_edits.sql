-- The offers that edits change.
-- uses: flat_phase_prepare, edited_payment_sheet
WITH offers AS (
    SELECT edited, route_code_2, max_route_fare, paid_seats, payment_value,
        list_sort(list(DISTINCT [tstart, tend, (target_freq_route + 0)::VARCHAR])) AS terms
    FROM (SELECT false AS edited, * FROM flat_phase_prepare UNION ALL SELECT true, * FROM edited_payment_sheet)
    GROUP BY ALL
)
SELECT coalesce(a.route_code_2, b.route_code_2) AS route_code_2,
    CASE WHEN a.edited IS NULL THEN 'added' WHEN b.edited IS NULL THEN 'removed' ELSE 'changed' END AS change,
    a.max_route_fare AS old_max_route_fare, b.max_route_fare AS new_max_route_fare,
    a.paid_seats AS old_paid_seats, b.paid_seats AS new_paid_seats,
    a.payment_value AS old_payment_value, b.payment_value AS new_payment_value
FROM (FROM offers WHERE NOT edited) a
FULL JOIN (FROM offers WHERE edited) b ON a.route_code_2 IS NOT DISTINCT FROM b.route_code_2
WHERE a.terms IS DISTINCT FROM b.terms OR a.max_route_fare IS DISTINCT FROM b.max_route_fare
    OR a.paid_seats IS DISTINCT FROM b.paid_seats
