-- uses: known_loads, seasonal_baseline
WITH residuals AS (
    SELECT series, date_utc, load_mw, load_mw - baseline AS residual, median(residual) OVER (PARTITION BY series) AS m
    FROM known_loads JOIN seasonal_baseline USING (series, iso_week, iso_weekday, utc_hour, utc_minute)
    WHERE n_loads >= 2
), spreads AS (
    SELECT *, median(abs(residual - m)) OVER (PARTITION BY series) AS d FROM residuals
)
SELECT series, date_utc, load_mw, residual, 0.6745 * (residual - m) / d AS score
FROM spreads
WHERE d >= 1e-9 AND abs(score) > 3.5
