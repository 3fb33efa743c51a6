-- uses: load_residuals
WITH own AS (
    SELECT
        if(contains(series, 'Métropole'), 'metro', 'region') AS series_level, series, date_utc,
        baseline AS forecast_mw, (baseline IS NULL)::BIGINT AS n_missing
    FROM load_residuals
    WHERE date_utc IN (SELECT date_utc FROM forecast_horizon)
)
SELECT * FROM own
UNION ALL
SELECT 'total', 'France', date_utc, if(sum(n_missing) = 0, sum(forecast_mw), NULL), sum(n_missing)::BIGINT
FROM own
WHERE series_level = 'region'
GROUP BY date_utc
