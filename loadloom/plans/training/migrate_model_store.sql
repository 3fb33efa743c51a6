-- uses: fit_scalers, saved_layers
WITH scalers AS (SELECT series, list(column_name) AS scaled FROM fit_scalers GROUP BY series)
SELECT
    series, layer_no::INT AS layer_no, width::INT AS n_inputs, len(bias)::INT AS n_outputs,
    len(flatten([weight, bias, gamma, beta, run_mean, run_var])) AS n_values,
    list_sum([abs(weight[j]::DOUBLE) * j FOR j IN range(1, len(weight) + 1)]) AS weight_checksum,
    coalesce(len(scaled), 0)::INT AS n_scalers,
    list_has_all(coalesce(scaled, []), feature_names) AS usable
FROM saved_layers JOIN saved_models USING (series) LEFT JOIN scalers USING (series)
