-- Two further waves on the new survey and the edited roster, each drawn under its own name.
-- reads: hourly_summary as hourly_stats
-- reads: roster_edits_merge as route_roster
-- uses: payment_info, stage_units
WITH names(phase, wave) AS (VALUES ('phase2', 'phase4'), ('phase3', 'phase5')), ranked AS (
    SELECT phase, branch_code,
        row_number() OVER (PARTITION BY phase, strata ORDER BY md5('4982392|unit|' || wave || '|' || branch_code)) AS place,
        count(*) OVER (PARTITION BY phase, strata)
            + (md5('4982392|coin|' || wave || coalesce('|' || strata, ''))[1] <= '7')::INT AS places
    FROM stage_units JOIN names USING (phase)
)
SELECT p.* REPLACE (wave AS phase),
    CASE WHEN place <= places // 2 THEN 'Treatment' WHEN place IS NOT NULL THEN 'Control' END AS "group"
FROM payment_info p JOIN names n ON n.phase = p.phase
LEFT JOIN ranked r ON r.phase = p.phase AND r.branch_code = p.branch_code
