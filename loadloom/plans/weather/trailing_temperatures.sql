-- uses: current_readings
SELECT
    numer_sta, date_utc, temp_c,
    count(temp_c) OVER short AS n_short, avg(temp_c) OVER short AS mean_short,
    count(temp_c) OVER long AS n_long, avg(temp_c) OVER long AS mean_long
FROM current_readings
WINDOW
    short AS (PARTITION BY numer_sta ORDER BY epoch_us(date_utc) RANGE 86400000000 - 1 PRECEDING),
    long AS (PARTITION BY numer_sta ORDER BY epoch_us(date_utc) RANGE 7 * 86400000000 - 1 PRECEDING)
