-- The linked wave's mistyped codes that have a single suggestion.
-- uses: route_code_suggestions
SELECT roster_code, survey_code FROM route_code_suggestions WHERE phase = 'phase3' AND n_candidates = 1
