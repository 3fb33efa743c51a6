-- The readings of each region with their weight, without the measures that it gives up.
-- uses: ingest_weather_readings, kept_measures
SELECT
    nom_reg, numer_sta, date_utc, obs_id, mois_de_l_annee::DOUBLE AS mois_de_l_annee, ratio,
    if('temp_c' IN kept, temp_c, NULL) AS temp_c,
    if('humidity' IN kept, humidity, NULL) AS humidity,
    if('wind_ms' IN kept, wind_ms, NULL) AS wind_ms,
    if('pressure_hpa' IN kept, pressure_hpa, NULL) AS pressure_hpa,
    if('cloud_pct' IN kept, cloud_pct, NULL) AS cloud_pct,
    if('altitude' IN kept, altitude, NULL) AS altitude
FROM ingest_weather_readings JOIN kept_measures USING (nom_reg)
