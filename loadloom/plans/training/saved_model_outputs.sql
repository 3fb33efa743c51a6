-- What each usable saved model makes of each complete history row, as a z-score.
-- uses: standardize_features, usable_saved_models, saved_layers
WITH RECURSIVE signals AS (
    SELECT
        series, scaled_label, restored_label, 0::BIGINT AS depth, false AS done,
        list_select(scaled_features, places) AS signal
    FROM standardize_features JOIN usable_saved_models USING (series)
    WHERE is_history
    UNION ALL
    SELECT
        s.series, scaled_label, restored_label, layer_no, l.is_last,
        [
            if(l.is_last OR z >= 0, z, z * 0.01)
            FOR z IN [list_dot_product(units[j], signal) * gain[j] + shift[j] FOR j IN range(1, len(bias) + 1)]
        ]
    FROM signals s JOIN saved_layers l ON l.series = s.series AND layer_no = depth + 1
)
SELECT series, signal[1] AS scaled_output, scaled_label, restored_label, scale
FROM signals JOIN usable_saved_models USING (series)
WHERE done
