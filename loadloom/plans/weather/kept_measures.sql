-- The names of the measures that each region keeps.
-- uses: sparse_measure_manifest
SELECT nom_reg, coalesce(list(measure) FILTER (kept), []) AS kept
FROM sparse_measure_manifest
GROUP BY nom_reg
