-- uses: current_readings
WITH ranges (measure, low, high) AS (
    VALUES
        ('temp_c', -60, 60), ('humidity', 0, 100), ('wind_ms', 0, 120),
        ('pressure_hpa', 850, 1100), ('cloud_pct', 0, 100)
), measured AS (
    FROM current_readings UNPIVOT (bad_value FOR measure IN (temp_c, humidity, wind_ms, pressure_hpa, cloud_pct))
)
SELECT numer_sta, date_utc, measure, obs_id, bad_value, if(bad_value < low, 'too_low', 'too_high') AS reason
FROM measured JOIN ranges USING (measure)
WHERE bad_value NOT BETWEEN low AND high
