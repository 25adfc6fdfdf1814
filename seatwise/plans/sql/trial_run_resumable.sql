-- The number of records in each delivered file.
-- uses: route_hourly, merged_hourly, stage_strata, payment_info, treatment_groups
WITH files AS (
    SELECT 'phase1' AS phase, 'treatment_groups' AS output
    UNION ALL
    SELECT phase, unnest(['route_hourly', 'merged_hourly', 'stage_strata', 'payment_info', 'treatment_groups'])
    FROM unnest(['phase2', 'phase3']) waves(phase)
), records AS (
    SELECT phase, 'route_hourly' AS output FROM route_hourly
    UNION ALL SELECT phase, 'merged_hourly' FROM merged_hourly
    UNION ALL SELECT phase, 'stage_strata' FROM stage_strata
    UNION ALL SELECT phase, 'payment_info' FROM payment_info
    UNION ALL SELECT phase, 'treatment_groups' FROM treatment_groups
)
SELECT phase, output, count(records.phase) AS n_rows FROM files LEFT JOIN records USING (phase, output) GROUP BY ALL
