-- uses: current_readings, series_timeline
SELECT
    nom_reg, numer_sta, t.date_utc, (epoch_us(r.date_utc) - epoch_us(t.date_utc)) / 1e6 AS offset_s,
    temp_c, humidity, wind_ms, pressure_hpa, cloud_pct, altitude
FROM current_readings r
JOIN series_timeline t ON t.series = r.nom_reg AND abs(epoch_us(r.date_utc) - epoch_us(t.date_utc)) <= 600000000
QUALIFY row_number() OVER (PARTITION BY nom_reg, numer_sta, t.date_utc ORDER BY abs(offset_s), offset_s) = 1
