-- uses: fit_scalers
SELECT
    v.series, date_utc, is_history,
    list((value - own.center) / own.scale ORDER BY place) AS scaled_features,
    any_value((label - target.center) / target.scale) AS scaled_label,
    any_value(label) AS restored_label
FROM feature_values v
JOIN fit_scalers own ON own.series = v.series AND own.column_name = feature_name
JOIN fit_scalers target ON target.series = v.series AND target.column_name = 'residual'
GROUP BY ALL
