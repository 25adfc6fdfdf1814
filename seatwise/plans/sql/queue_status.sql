-- The stage sheet with its flags.
-- uses: included_routes
SELECT queue_code, EXISTS (FROM excluded_queues e WHERE e.queue_code = s.queue_code) AS excluded,
    EXISTS (FROM included_routes r WHERE r.branch_code IS NOT DISTINCT FROM s.branch_code) AS has_routes,
    * EXCLUDE (queue_code)
FROM stage_roster s
