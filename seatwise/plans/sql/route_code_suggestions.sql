-- Unmatched codes one edit apart, by comparing every pair. DuckDB's own distance counts bytes, so it only screens.
-- uses: unmatched_routes
WITH codes AS (
    SELECT *, replace(lower(trim(route_code, ' ')), '-', '_') AS plain FROM unmatched_routes
), pairs AS (
    SELECT phase, r.route_code AS roster_code, s.route_code AS survey_code, r.plain AS a, s.plain AS b
    FROM codes r JOIN codes s USING (phase)
    WHERE r.side = 'roster_only' AND s.side = 'survey_only' AND levenshtein(r.plain, s.plain) <= 4
)
SELECT phase, roster_code, survey_code, IF(a = b, 0, 1) AS distance,
    count(*) OVER (PARTITION BY phase, roster_code) AS n_candidates
FROM pairs
WHERE list_bool_or([
    left(a, i) = left(b, i) AND list_has_any([a[i + 1:], a[i + 2:]], [b[i + 1:], b[i + 2:]])
    FOR i IN range(length(a) + 1)
])
