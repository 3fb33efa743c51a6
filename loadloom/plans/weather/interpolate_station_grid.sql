-- uses: pruned_readings, series_timeline
WITH grid AS (
    SELECT *
    FROM (SELECT DISTINCT nom_reg, numer_sta FROM pruned_readings)
    JOIN series_timeline ON series = nom_reg
    LEFT JOIN pruned_readings USING (nom_reg, numer_sta, date_utc)
), neighbours AS (
    SELECT
        *,
        last_value(value IGNORE NULLS) OVER forward AS v0,
        max(pos) FILTER (value IS NOT NULL) OVER forward AS p0,
        last_value(value IGNORE NULLS) OVER backward AS v1,
        min(pos) FILTER (value IS NOT NULL) OVER backward AS p1
    FROM grid
    UNPIVOT INCLUDE NULLS (
        value FOR measure IN (temp_c, humidity, wind_ms, pressure_hpa, cloud_pct, altitude, ratio)
    )
    WINDOW forward AS (PARTITION BY nom_reg, numer_sta, measure ORDER BY pos),
        backward AS (PARTITION BY nom_reg, numer_sta, measure ORDER BY pos DESC)
), lines AS (
    SELECT *, coalesce(v0 + (v1 - v0) * (pos - p0) / nullif(p1 - p0, 0), v0, v1) AS filled FROM neighbours
)
SELECT
    nom_reg, numer_sta, date_utc, obs_id IS NOT NULL AS observed,
    max(filled) FILTER (measure = 'temp_c') AS temp_c,
    max(filled) FILTER (measure = 'humidity') AS humidity,
    max(filled) FILTER (measure = 'wind_ms') AS wind_ms,
    max(filled) FILTER (measure = 'pressure_hpa') AS pressure_hpa,
    max(filled) FILTER (measure = 'cloud_pct') AS cloud_pct,
    max(filled) FILTER (measure = 'altitude') AS altitude,
    max(filled) FILTER (measure = 'ratio') AS ratio
FROM lines
GROUP BY ALL
