-- uses: current_readings, seasonal_baseline, horizon_slots
WITH names AS (
    SELECT series FROM load_history
    UNION SELECT nom_reg FROM current_readings WHERE nom_reg IS NOT NULL
    UNION SELECT metro FROM metro_stations
    UNION SELECT series FROM saved_models
), stations AS (
    SELECT DISTINCT nom_reg, numer_sta FROM current_readings
), covered AS (
    SELECT series FROM seasonal_baseline JOIN horizon_slots USING (iso_week, iso_weekday, utc_hour, utc_minute)
)
SELECT
    series,
    contains(series, 'Métropole') AS is_metro,
    metro IS NOT NULL AS is_mapped,
    series IN (SELECT series FROM saved_models) AS has_model,
    EXISTS (
        FROM stations s
        WHERE s.nom_reg = coalesce(m.nom_reg, series) AND (metro IS NULL OR s.numer_sta = m.numer_sta)
    ) AS has_weather,
    (SELECT count(*) FROM known_loads l WHERE l.series = n.series) AS n_loads,
    (SELECT count(*) FROM horizon_slots)
        - (SELECT count(*) FROM covered c WHERE c.series = n.series) AS n_without_baseline
FROM names n LEFT JOIN metro_stations m ON metro = series
