-- The linked wave's payment sheet after the sure repairs.
-- reads: repaired_roster as linked_roster_prepare
-- uses: linked_phase_prepare, sure_repairs
SELECT *, route_code IN (SELECT survey_code FROM sure_repairs) AS repaired FROM linked_phase_prepare
