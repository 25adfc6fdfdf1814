-- The flat roster after all edits.
WITH winners AS (
    FROM roster_edits WHERE route_code IS NOT NULL AND edit_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY route_code ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * FROM route_roster ANTI JOIN winners USING (route_code)
UNION ALL BY NAME
SELECT * EXCLUDE (edited_at, received_at, edit_kind) FROM winners WHERE edit_kind = 'upsert'
