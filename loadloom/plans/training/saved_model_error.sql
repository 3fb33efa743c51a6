-- uses: saved_model_outputs
SELECT
    series, count(*) AS n_rows,
    avg((scaled_output - scaled_label) ^ 2) AS scaled_mse,
    sqrt(scaled_mse) * scale AS model_rmse_mw,
    sqrt(avg(restored_label ^ 2)) AS baseline_rmse_mw
FROM saved_model_outputs
GROUP BY series, scale
