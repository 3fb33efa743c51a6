WITH feeds AS (
    SELECT
        'weather' AS feed, numer_sta AS entity, date_utc, obs_id AS id,
        [temp_c, humidity, wind_ms, pressure_hpa, cloud_pct, altitude] AS content
    FROM weather_obs
    UNION ALL
    SELECT 'load', series, date_utc, load_id, [load_mw] FROM load_history
)
SELECT
    feed, entity, date_utc, count(*) AS n_rows, count(DISTINCT id) AS n_versions, max(id) AS winning_id,
    count(DISTINCT [coalesce(x, 'NaN') FOR x IN content]) > 1 AS conflicting
FROM feeds
GROUP BY feed, entity, date_utc
HAVING count(*) > 1
