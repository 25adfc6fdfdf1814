-- The price of each priced code.
-- uses: payment_info
SELECT DISTINCT phase, route_code, max_route_fare, paid_seats, payment_value FROM payment_info
