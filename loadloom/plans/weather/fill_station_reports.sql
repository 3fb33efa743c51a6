-- uses: current_readings
WITH grid AS (
    SELECT *, row_number() OVER (PARTITION BY numer_sta ORDER BY date_utc) AS pos FROM current_readings
), neighbours AS (
    SELECT
        *,
        last_value(value IGNORE NULLS) OVER forward AS v0,
        max(pos) FILTER (value IS NOT NULL) OVER forward AS p0,
        last_value(value IGNORE NULLS) OVER backward AS v1,
        min(pos) FILTER (value IS NOT NULL) OVER backward AS p1,
        max(date_utc) FILTER (value IS NOT NULL) OVER forward AS t0,
        min(date_utc) FILTER (value IS NOT NULL) OVER backward AS t1
    FROM grid
    UNPIVOT INCLUDE NULLS (
        value FOR measure IN (temp_c, humidity, wind_ms, pressure_hpa, cloud_pct, altitude)
    )
    WINDOW forward AS (PARTITION BY numer_sta, measure ORDER BY pos),
        backward AS (PARTITION BY numer_sta, measure ORDER BY pos DESC)
), lines AS (
    SELECT *, if(pos - p0 <= 10, coalesce(v0 + (v1 - v0) * (pos - p0) / nullif(p1 - p0, 0), v0), NULL) AS filled
    FROM neighbours
)
SELECT
    numer_sta, date_utc,
    max(filled) FILTER (measure = 'temp_c') AS temp_c,
    max(filled) FILTER (measure = 'humidity') AS humidity,
    max(filled) FILTER (measure = 'wind_ms') AS wind_ms,
    max(filled) FILTER (measure = 'pressure_hpa') AS pressure_hpa,
    max(filled) FILTER (measure = 'cloud_pct') AS cloud_pct,
    max(filled) FILTER (measure = 'altitude') AS altitude,
    list_filter(
        ['temp_c', 'humidity', 'wind_ms', 'pressure_hpa', 'cloud_pct', 'altitude'],
        lambda name: list_contains(list(measure) FILTER (value IS NULL AND filled IS NOT NULL), name)
    ) AS filled,
    max(epoch_us(coalesce(t1, date_utc)) - epoch_us(t0)) FILTER (value IS NULL AND lines.filled IS NOT NULL)
        / 3600e6 AS gap_hours
FROM lines
GROUP BY ALL
