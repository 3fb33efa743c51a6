-- The report with the highest id per station and instant, with NaN as null.
SELECT
    obs_id, date_utc, numer_sta, code_dep, nom_reg, mois_de_l_annee,
    if(isnan(temp_c), NULL, temp_c) AS temp_c,
    if(isnan(humidity), NULL, humidity) AS humidity,
    if(isnan(wind_ms), NULL, wind_ms) AS wind_ms,
    if(isnan(pressure_hpa), NULL, pressure_hpa) AS pressure_hpa,
    if(isnan(cloud_pct), NULL, cloud_pct) AS cloud_pct,
    if(isnan(altitude), NULL, altitude) AS altitude
FROM weather_obs
QUALIFY row_number() OVER (PARTITION BY numer_sta, date_utc ORDER BY obs_id DESC) = 1
