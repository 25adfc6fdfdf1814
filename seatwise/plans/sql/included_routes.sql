-- The routes of the linked wave that take part.
SELECT * REPLACE (replace(lower(route_code), '-', '_') AS route_code)
FROM route_list WHERE route_code IS NOT NULL AND final_ish_decision_for_stage_meetings = 'include'
