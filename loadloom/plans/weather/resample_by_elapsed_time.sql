-- uses: measure_neighbours
WITH ticks AS (
    SELECT *, (floor(t / 1800e6)::BIGINT + unnest(range(11))) * 1800000000 AS tick FROM measure_neighbours
), estimates AS (
    SELECT *, if(tick = t, value, value + (v1 - value) * (tick - t) / (t1 - t)) AS estimate
    FROM ticks
    WHERE tick = t OR (tick > t AND tick < t1 AND t1 - t <= 5 * 3600e6)
)
SELECT
    numer_sta, make_timestamptz(tick) AS date_utc,
    max(estimate) FILTER (measure = 'temp_c') AS temp_c,
    max(estimate) FILTER (measure = 'humidity') AS humidity,
    max(estimate) FILTER (measure = 'wind_ms') AS wind_ms,
    max(estimate) FILTER (measure = 'pressure_hpa') AS pressure_hpa,
    max(estimate) FILTER (measure = 'cloud_pct') AS cloud_pct
FROM estimates
GROUP BY ALL
