-- The routes that fall with a partner.
-- uses: pooling_notes
WITH RECURSIVE candidates AS (
    SELECT DISTINCT route_code FROM route_roster WHERE route_code IS NOT NULL AND treat_route <> 'No'
), falls AS (
    SELECT route_code, [route_code] AS trail FROM pooling_notes WHERE partner NOT IN (FROM candidates)
    UNION
    SELECT n.route_code, list_append(trail, n.route_code) FROM falls f JOIN pooling_notes n ON partner = f.route_code
    WHERE NOT list_contains(trail, n.route_code)
)
SELECT route_code, count(trail) = 0 AS eligible, min(len(trail))::INTEGER AS fell_in_round
FROM candidates LEFT JOIN falls USING (route_code) GROUP BY ALL
