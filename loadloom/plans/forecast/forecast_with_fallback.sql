-- uses: timeline_slots, load_residuals, predict_from_saved_models
WITH choices AS (
    SELECT
        series, date_utc, p.forecast_mw AS model, r.baseline,
        avg(if(is_history, t.load_mw, NULL)) OVER (PARTITION BY series, iso_weekday, utc_hour, utc_minute) AS weekly
    FROM timeline_slots t
    JOIN load_residuals r USING (series, date_utc)
    LEFT JOIN predict_from_saved_models p USING (series, date_utc)
    QUALIFY NOT is_history
), own AS (
    SELECT
        if(contains(series, 'Métropole'), 'metro', 'region') AS series_level, series, date_utc,
        coalesce(model, baseline, weekly) AS forecast_mw,
        CASE
            WHEN model IS NOT NULL THEN 'model'
            WHEN baseline IS NOT NULL THEN 'baseline'
            WHEN weekly IS NOT NULL THEN 'weekly'
        END AS method
    FROM choices
)
SELECT * FROM own
UNION ALL
SELECT
    'total', 'France', date_utc,
    CASE WHEN bool_and(forecast_mw IS NOT NULL) FILTER (series_level = 'region')
        THEN sum(forecast_mw) FILTER (series_level = 'region') END,
    NULL
FROM own
GROUP BY date_utc
