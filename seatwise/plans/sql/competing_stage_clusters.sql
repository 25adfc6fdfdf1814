-- Clusters of stages with shared services.
-- uses: assignment_auditable, eligible_routes
WITH RECURSIVE services AS (
    SELECT DISTINCT phase, branch_code, taxi_park, lower(trim(route_name, ' ')) AS destination
    FROM eligible_routes SEMI JOIN assignment_auditable USING (phase, branch_code)
), rivals AS (
    SELECT DISTINCT phase, a.branch_code AS other, b.branch_code AS onward
    FROM services a JOIN services b USING (phase, taxi_park, destination)
), reach AS (
    SELECT phase, branch_code, branch_code AS other FROM assignment_auditable
    UNION
    SELECT phase, branch_code, onward FROM reach JOIN rivals USING (phase, other)
)
SELECT r.phase, r.branch_code, min(other) AS cluster_code, count(*) AS cluster_size,
    count(*) FILTER ("group" = 'Treatment') AS n_treated, count(DISTINCT "group") = 2 AS mixed
FROM reach r JOIN assignment_auditable a ON r.phase = a.phase AND other = a.branch_code GROUP BY ALL
