-- The feature matrix with one row per value.
-- uses: feature_matrix
SELECT
    series, date_utc, is_history, label,
    unnest(feature_names) AS feature_name, unnest(features) AS value, generate_subscripts(features, 1) AS place
FROM feature_matrix
