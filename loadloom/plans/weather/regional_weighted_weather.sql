-- uses: interpolate_station_grid
SELECT
    nom_reg, date_utc,
    sum(temp_c * ratio) AS temp_c,
    sum(humidity * ratio) AS humidity,
    sum(wind_ms * ratio) AS wind_ms,
    sum(pressure_hpa * ratio) AS pressure_hpa,
    sum(cloud_pct * ratio) AS cloud_pct,
    sum(altitude * ratio) AS altitude,
    count(*) AS n_stations,
    sum(ratio) AS ratio_sum
FROM interpolate_station_grid
GROUP BY ALL
