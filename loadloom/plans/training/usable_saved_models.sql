-- The saved models whose inputs their series has, with where each input lies in its feature vector.
-- uses: fit_scalers
SELECT
    series, m.feature_names, layers, center, scale,
    [list_position(own.feature_names, x) FOR x IN m.feature_names] AS places
FROM saved_models m
JOIN (SELECT DISTINCT series, feature_names FROM feature_matrix) own USING (series)
JOIN fit_scalers USING (series)
WHERE column_name = 'residual' AND list_has_all(own.feature_names, m.feature_names)
