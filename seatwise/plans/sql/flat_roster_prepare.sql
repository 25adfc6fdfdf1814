-- The eligible routes of the one-sheet roster.
-- uses: window_parse, fare_parse
SELECT taxi_park, park_name, stage, branch_code, strata, route_code, route_name,
    coalesce(r.route_code_2, route_code) AS route_code_2,
    array_to_string([
        upper(word[1]) || lower(word[2:])
        FOR word IN regexp_extract_all(coalesce(r.route_name_2, route_name), '(?s)[\pL\pM\p{Nd}''’]+|.')
    ], '') AS route_name_2,
    treat_route, nullif(final_treatment_window, 'NA') AS treatment_window, tstart, tend, f.fare AS route_fare
FROM route_roster r
JOIN window_parse w ON w.phase = 'phase2' AND window_text IS NOT DISTINCT FROM final_treatment_window
JOIN fare_parse f ON f.phase = 'phase2' AND fare_text IS NOT DISTINCT FROM r.route_fare
WHERE treat_route <> 'No'
