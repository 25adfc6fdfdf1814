-- Treated and control stages compared.
-- uses: stage_baseline, assignment_auditable
WITH measured AS (
    FROM (FROM stage_baseline JOIN assignment_auditable USING (phase, branch_code))
    UNPIVOT (x FOR measure IN (headway, fare, seats))
), split AS (
    SELECT phase, measure, IF("group" = 'Treatment', x, NULL) AS t, IF("group" = 'Control', x, NULL) AS c
    FROM (FROM unnest(['phase2', 'phase3']) a(phase), unnest(['headway', 'fare', 'seats']) b(measure))
    LEFT JOIN measured USING (phase, measure)
)
SELECT phase, measure, count(t) AS n_treatment, count(c) AS n_control, avg(t) AS mean_treatment,
    avg(c) AS mean_control, (avg(t) - avg(c)) / nullif(sqrt((var_samp(t) + var_samp(c)) / 2), 0) AS std_diff
FROM split GROUP BY ALL
