-- uses: feature_values
SELECT
    series, feature_name, count(*) AS n_rows,
    if(least(stddev_pop(value), stddev_pop(label)) < 1e-9, NULL, corr(label, value)) AS correlation,
    if(stddev_pop(value) < 1e-9, NULL, regr_slope(label, value)) AS slope
FROM feature_values
WHERE is_history
GROUP BY series, feature_name
