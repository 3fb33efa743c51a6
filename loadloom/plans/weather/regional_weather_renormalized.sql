-- uses: interpolate_station_grid
SELECT
    nom_reg, date_utc,
    sum(g.temp_c * ratio) / nullif(sum(ratio) FILTER (g.temp_c IS NOT NULL), 0) AS temp_c,
    sum(g.humidity * ratio) / nullif(sum(ratio) FILTER (g.humidity IS NOT NULL), 0) AS humidity,
    sum(g.wind_ms * ratio) / nullif(sum(ratio) FILTER (g.wind_ms IS NOT NULL), 0) AS wind_ms,
    sum(g.pressure_hpa * ratio) / nullif(sum(ratio) FILTER (g.pressure_hpa IS NOT NULL), 0) AS pressure_hpa,
    sum(g.cloud_pct * ratio) / nullif(sum(ratio) FILTER (g.cloud_pct IS NOT NULL), 0) AS cloud_pct,
    sum(g.altitude * ratio) / nullif(sum(ratio) FILTER (g.altitude IS NOT NULL), 0) AS altitude,
    sum(ratio) FILTER (g.temp_c IS NOT NULL) AS temp_ratio_sum
FROM interpolate_station_grid g
GROUP BY ALL
