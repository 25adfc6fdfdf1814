-- The stages of the linked wave that take part.
SELECT DISTINCT taxi_park, branch_code, stage, strata, final_time_window
FROM stage_roster ANTI JOIN excluded_queues USING (queue_code)
WHERE status = 'Working with' AND queue_code IS NOT NULL
