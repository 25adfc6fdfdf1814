-- Each partner that a route's decision names.
FROM (
    SELECT route_code, trim(unnest(string_split(treat_route[21:-2], ',')), ' ') AS partner FROM route_roster
    WHERE route_code IS NOT NULL AND starts_with(treat_route, 'Yes (if pooled with ') AND ends_with(treat_route, ')')
) WHERE partner <> ''
