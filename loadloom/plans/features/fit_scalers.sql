-- uses: feature_values
SELECT
    series, column_name, count(*) AS n_rows, avg(value) AS center,
    if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS scale
FROM (
    SELECT series, feature_name AS column_name, value FROM feature_values WHERE is_history
    UNION ALL
    SELECT series, 'residual', label FROM feature_matrix WHERE is_history
)
GROUP BY series, column_name
