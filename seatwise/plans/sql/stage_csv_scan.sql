-- The well-formed records of all stage lists.
WITH lines AS (
    SELECT file_id, phase, [
        [
            IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)
        ]
        FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
    ] AS records
    FROM stage_files
), cells AS (
    SELECT file_id, phase, names, [nullif(nullif(trim(cell, ' '), ''), 'NA') FOR cell IN fields] AS texts
    FROM (SELECT file_id, phase, records[1] AS names, unnest(records[2:]) AS fields FROM lines)
    WHERE len(fields) = len(names)
)
SELECT file_id, phase,
    texts[coalesce(list_position(names, 'taxi_park'), list_position(names, 'park_name'))] AS taxi_park,
    texts[list_position(names, 'stage')] AS stage, texts[list_position(names, 'branch_code')] AS branch_code,
    texts[coalesce(list_position(names, 'strata'), list_position(names, 'stratum'))] AS strata
FROM cells
