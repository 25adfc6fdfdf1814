-- The flat wave's payment sheet after all edits.
-- reads: roster_edits_merge as route_roster
-- uses: flat_phase_prepare
SELECT * FROM flat_phase_prepare
