-- uses: scenario_forecasts
WITH own AS (
    SELECT
        if(contains(series, 'Métropole'), 'metro', 'region') AS series_level, series, date_utc, baseline, forecast_mw
    FROM scenario_forecasts
    WHERE shift_c = 0
)
SELECT * FROM own
UNION ALL
SELECT
    'total', 'France', date_utc, NULL,
    CASE
        WHEN count(forecast_mw) FILTER (series_level = 'region')
            = (SELECT count(DISTINCT series) FROM own WHERE series_level = 'region')
        THEN sum(forecast_mw) FILTER (series_level = 'region')
    END
FROM own
GROUP BY date_utc
