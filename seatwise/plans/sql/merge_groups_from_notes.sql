-- Routes tied together by their notes.
-- uses: pooling_notes
WITH RECURSIVE known AS (
    FROM pooling_notes WHERE partner IN (SELECT route_code FROM route_roster)
), ties AS (
    SELECT route_code AS other, partner AS onward FROM known UNION SELECT partner, route_code FROM known
), reach AS (
    SELECT other AS route_code, other FROM ties
    UNION
    SELECT route_code, onward FROM reach JOIN ties USING (other)
)
SELECT reach.route_code, min(other) AS group_code, count(DISTINCT other) AS group_size,
    count(DISTINCT coalesce(route_code_2, other)) AS n_priced_codes
FROM reach JOIN route_roster r ON r.route_code = other GROUP BY 1 HAVING group_size > 1
