-- Typed route codes and names with their tidy forms.
SELECT DISTINCT r.route_code AS typed_code, routes AS typed_name, replace(lower(r.route_code), '-', '_') AS route_code,
    array_to_string([
        upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(routes, '(?s)[\pL\pM\p{Nd}''’]+|.')
    ], '') AS route_name
FROM route_list r
