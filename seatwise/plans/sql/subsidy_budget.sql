-- The cost of the subsidy with subtotals.
-- uses: assignment_auditable, payment_info
WITH costs AS (
    SELECT phase, coalesce(a."group", 'Unassigned') AS "group", park_name, payment_value,
        split_part(tend, ':', 1)::INTEGER - split_part(tstart, ':', 1)::INTEGER AS n_hours
    FROM payment_info LEFT JOIN assignment_auditable a USING (phase, branch_code)
)
SELECT ['park', 'group', 'phase', 'total'][bit_count(grouping(phase, "group", park_name)) + 1] AS level,
    phase, "group", park_name, count(*) AS n_rows, count(*) FILTER (payment_value IS NULL) AS n_unpriced,
    coalesce(sum(payment_value), 0) AS hourly_cost, coalesce(sum(payment_value * n_hours), 0) AS daily_cost
FROM costs GROUP BY ROLLUP (phase, "group", park_name)
