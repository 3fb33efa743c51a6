-- The forecast of every horizon row under each temperature shift.
-- uses: standardize_features, usable_saved_models, saved_layers
WITH RECURSIVE signals AS (
    SELECT
        series, date_utc, shift_c, 0::BIGINT AS depth, false AS done,
        [
            scaled_features[places[j]] + if(feature_names[j] = 'temp_c', shift_c / temp_scale, 0)
            FOR j IN range(1, len(places) + 1)
        ] AS signal
    FROM standardize_features
    JOIN (SELECT *, unnest([-5, -2, 0, 2, 5]) AS shift_c FROM usable_saved_models) USING (series)
    LEFT JOIN (SELECT series, scale AS temp_scale FROM fit_scalers WHERE column_name = 'temp_c') USING (series)
    WHERE NOT is_history AND list_count(signal) = len(signal)
    UNION ALL
    SELECT
        s.series, date_utc, shift_c, layer_no, l.is_last,
        [
            if(l.is_last OR z >= 0, z, z * 0.01)
            FOR z IN [list_dot_product(units[j], signal) * gain[j] + shift[j] FOR j IN range(1, len(bias) + 1)]
        ]
    FROM signals s JOIN saved_layers l ON l.series = s.series AND layer_no = depth + 1
), predictions AS (
    SELECT series, date_utc, shift_c, signal[1] * scale + center AS predicted
    FROM signals JOIN usable_saved_models USING (series)
    WHERE done
)
SELECT series, date_utc, shift_c, features[-1] AS baseline, baseline + predicted AS forecast_mw
FROM (SELECT *, unnest([-5, -2, 0, 2, 5]) AS shift_c FROM feature_matrix WHERE NOT is_history)
LEFT JOIN predictions USING (series, date_utc, shift_c)
