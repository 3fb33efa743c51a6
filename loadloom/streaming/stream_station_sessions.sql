WITH gaps AS (
    SELECT *, epoch_us(date_utc) - epoch_us(lag(date_utc) OVER (PARTITION BY numer_sta ORDER BY date_utc)) AS gap
    FROM (SELECT DISTINCT numer_sta, date_utc FROM weather_obs)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 5 * 3600e6) OVER (PARTITION BY numer_sta ORDER BY date_utc) AS session
    FROM gaps
), sessions AS (
    SELECT numer_sta, min(date_utc) AS first_utc, max(date_utc) AS last_utc, count(*) AS n_instants
    FROM numbered
    GROUP BY numer_sta, session
)
SELECT *, (epoch_us(lead(first_utc) OVER station) - epoch_us(last_utc)) / 1e6 AS silence_after_s
FROM sessions
WINDOW station AS (PARTITION BY numer_sta ORDER BY first_utc)
