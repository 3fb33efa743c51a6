-- uses: scenario_forecasts
SELECT series, shift_c, count(forecast_mw) AS n_forecasts, avg(forecast_mw) AS mean_mw, max(forecast_mw) AS peak_mw
FROM scenario_forecasts
GROUP BY ALL
