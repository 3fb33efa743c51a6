-- One row per layer of each saved model, with its batch normalization folded into a gain and a shift.
WITH layers AS (
    SELECT series, generate_subscripts(layers, 1) AS layer_no, unnest(layers, max_depth := 2) FROM saved_models
)
SELECT
    *,
    len(weight) // len(bias) AS width,
    [weight[(j - 1) * width + 1:j * width]::DOUBLE[] FOR j IN range(1, len(bias) + 1)] AS units,
    [coalesce(gamma[j] / sqrt(run_var[j]::DOUBLE + 1e-5), 1) FOR j IN range(1, len(bias) + 1)] AS gain,
    [
        (bias[j]::DOUBLE - coalesce(run_mean[j], 0)) * gain[j] + coalesce(beta[j], 0)
        FOR j IN range(1, len(bias) + 1)
    ] AS shift,
    gamma IS NULL AS is_last
FROM layers
