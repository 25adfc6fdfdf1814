-- The text of each exported payment record.
-- uses: payment_info
WITH cells AS (
    SELECT phase, [park_name, branch_code, stage, strata, route_code, route_name, tstart, tend] || [
        regexp_replace((x + 0)::VARCHAR, '\.0$', '')
        FOR x IN [target_freq_route, max_route_fare, paid_seats, payment_value]
    ] AS texts
    FROM payment_info
)
SELECT phase, array_to_string([
    CASE WHEN t IS NULL THEN 'NA'
         WHEN t = 'NA' OR regexp_matches(t, '[,"\r\n]') THEN '"' || replace(t, '"', '""') || '"'
         ELSE t END
    FOR t IN texts
], ',') AS record
FROM cells
