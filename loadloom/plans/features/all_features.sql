-- The regional and metro features together, with each series' region and kept measures.
-- uses: build_regional_features, build_metro_features, kept_measures
SELECT f.*, metro IS NOT NULL AS mapped, coalesce(m.nom_reg, series) AS nom_reg, coalesce(kept, []) AS kept
FROM (
    SELECT * FROM build_metro_features
    UNION ALL BY NAME
    SELECT * FROM build_regional_features WHERE series NOT IN (SELECT metro FROM metro_stations)
) f
LEFT JOIN metro_stations m ON metro = series
LEFT JOIN kept_measures k ON k.nom_reg = coalesce(m.nom_reg, series)
