-- uses: ingest_weather_readings
WITH stations AS (
    SELECT
        nom_reg, to_timestamp(floor(epoch(date_utc) / 10800) * 10800) AS window_start, numer_sta,
        count(*) AS n, avg(temp_c) AS mean, last(ratio ORDER BY date_utc) AS weight
    FROM ingest_weather_readings
    WHERE nom_reg IS NOT NULL AND temp_c IS NOT NULL
    GROUP BY ALL
)
SELECT
    nom_reg, window_start, sum(n)::BIGINT AS n_readings, count(*) AS n_stations,
    sum(mean * weight) / nullif(sum(weight), 0) AS weighted_temp_c
FROM stations
GROUP BY ALL
