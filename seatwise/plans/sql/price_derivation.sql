-- Targets and prices side by side.
-- uses: target_headway, paid_seats
SELECT t.*, max_route_fare, p.paid_seats, payment_value
FROM target_headway t FULL JOIN paid_seats p ON t.phase = p.phase AND t.route_code IS NOT DISTINCT FROM p.route_code
