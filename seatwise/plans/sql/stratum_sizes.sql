-- Units and treated units per stratum.
-- uses: treatment_groups
SELECT phase, stratum, count(*) AS n_units, count(*) FILTER ("group" = 'Treatment') AS n_treated
FROM treatment_groups GROUP BY ALL
