-- uses: standardize_features, usable_saved_models, saved_layers
WITH RECURSIVE signals AS (
    SELECT
        series, date_utc, muted, 0::BIGINT AS depth, false AS done,
        [if(j = muted, 0, scaled_features[places[j]]) FOR j IN range(1, len(places) + 1)] AS signal
    FROM standardize_features
    JOIN (SELECT series, places, unnest(range(len(places) + 1)) AS muted FROM usable_saved_models) USING (series)
    WHERE is_history
    UNION ALL
    SELECT
        s.series, date_utc, muted, layer_no, l.is_last,
        [
            if(l.is_last OR z >= 0, z, z * 0.01)
            FOR z IN [list_dot_product(units[j], signal) * gain[j] + shift[j] FOR j IN range(1, len(bias) + 1)]
        ]
    FROM signals s JOIN saved_layers l ON l.series = s.series AND layer_no = depth + 1
), outputs AS (
    SELECT series, date_utc, muted, signal[1] AS output FROM signals WHERE done
)
SELECT
    series, feature_names[changed.muted] AS feature_name, count(*) AS n_rows,
    avg(abs(changed.output - intact.output) * scale) AS mean_change_mw,
    max(abs(changed.output - intact.output) * scale) AS max_change_mw
FROM outputs changed JOIN outputs intact USING (series, date_utc) JOIN usable_saved_models USING (series)
WHERE changed.muted > 0 AND intact.muted = 0
GROUP BY ALL
