-- uses: metro_station_weather, calendar_features, load_residuals
SELECT
    series, date_utc, temp_c, humidity, wind_ms, pressure_hpa, cloud_pct, altitude, mois_de_l_annee, ratio,
    vacances_zone_a, vacances_zone_b, vacances_zone_c, cyclic_hour, cyclic_day, cyclic_week, cyclic_month,
    utc_year, is_saturday, is_sunday, is_winter, baseline, residual
FROM (SELECT *, metro AS series FROM metro_station_weather)
JOIN calendar_features USING (series, date_utc)
JOIN load_residuals USING (series, date_utc)
