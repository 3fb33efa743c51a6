-- Every known weather value with the ones before and after it at its station; times in microseconds.
-- uses: current_readings
SELECT
    numer_sta, measure, value, epoch_us(date_utc) AS t,
    lag(value) OVER track AS v0, lag(epoch_us(date_utc)) OVER track AS t0,
    lead(value) OVER track AS v1, lead(epoch_us(date_utc)) OVER track AS t1
FROM current_readings
UNPIVOT (value FOR measure IN (temp_c, humidity, wind_ms, pressure_hpa, cloud_pct))
WINDOW track AS (PARTITION BY numer_sta, measure ORDER BY date_utc)
