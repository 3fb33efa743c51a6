-- uses: fit_scalers
WITH ranges AS (
    SELECT series, feature_name, min(value) AS low, max(value) AS high
    FROM feature_values
    WHERE is_history
    GROUP BY ALL
)
SELECT
    series, feature_name,
    count(value) AS n_present,
    count(date_utc) - count(value) AS n_missing,
    count(*) FILTER (value < low - 1e-6 OR value > high + 1e-6) AS n_outside,
    (avg(value) - center) / scale AS mean_shift
FROM ranges
JOIN (SELECT *, column_name AS feature_name FROM fit_scalers) USING (series, feature_name)
LEFT JOIN (SELECT * FROM feature_values WHERE NOT is_history) USING (series, feature_name)
GROUP BY series, feature_name, center, scale
