-- The linked roster with its sure repairs made.
-- uses: linked_roster_prepare, sure_repairs
SELECT r.* REPLACE (coalesce(survey_code, route_code) AS route_code)
FROM linked_roster_prepare r LEFT JOIN sure_repairs ON roster_code = route_code
