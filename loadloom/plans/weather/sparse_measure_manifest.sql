-- uses: current_readings
SELECT
    nom_reg, measure,
    count(*) AS n_readings,
    count(*) - count(value) AS n_missing,
    100 * n_missing <= 15 * n_readings AS kept
FROM current_readings
UNPIVOT INCLUDE NULLS (value FOR measure IN (temp_c, humidity, wind_ms, pressure_hpa, cloud_pct, altitude))
WHERE nom_reg IS NOT NULL
GROUP BY nom_reg, measure
