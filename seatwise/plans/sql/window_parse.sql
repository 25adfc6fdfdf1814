-- The hours of each typed window.
WITH texts AS (
    SELECT 'phase2' AS phase, final_treatment_window AS window_text, count(*) AS n_rows FROM route_roster GROUP BY 2
    UNION ALL
    SELECT 'phase3', final_time_window, count(*) FROM stage_roster GROUP BY 2
), pieces AS (
    SELECT *, string_split(window_text, '-')[side] AS piece FROM (SELECT *, unnest([1, 2]) AS side FROM texts)
), hours AS (
    SELECT *,
        trim(IF(phase = 'phase3', regexp_replace(piece, '[ap]m', '', 'g'), piece), ' ') AS bare,
        IF(regexp_full_match(bare, '[0-9]{1,2}'), try_cast(bare AS INTEGER), NULL) AS typed,
        IF(typed <= 6, typed + 12, typed) AS guessed,
        try_cast(regexp_extract(lower(piece), '^ *([0-9]{1,2}) *[ap]m *$', 1) AS INTEGER) AS dial,
        IF(dial BETWEEN 1 AND 12, dial % 12 + IF(contains(lower(piece), 'p'), 12, 0), guessed) AS clock
    FROM pieces
)
SELECT phase, window_text, n_rows,
    max(guessed) FILTER (side = 1) AS tstart, max(guessed) FILTER (side = 2) AS tend,
    max(clock) FILTER (side = 1) AS clock_start, max(clock) FILTER (side = 2) AS clock_end
FROM hours GROUP BY ALL
