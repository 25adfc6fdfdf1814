-- The flat wave's units after all edits.
-- reads: roster_edits_merge as route_roster
-- uses: stage_units
SELECT * FROM stage_units WHERE phase = 'phase2'
