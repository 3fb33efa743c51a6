-- uses: current_readings, series_timeline
WITH neighbours AS (
    SELECT
        metro, date_utc, pos,
        last_value(temp_c IGNORE NULLS) OVER forward AS v0,
        max(pos) FILTER (temp_c IS NOT NULL) OVER forward AS p0,
        last_value(temp_c IGNORE NULLS) OVER backward AS v1,
        min(pos) FILTER (temp_c IS NOT NULL) OVER backward AS p1
    FROM metro_stations
    JOIN series_timeline ON series = metro
    LEFT JOIN current_readings USING (nom_reg, numer_sta, date_utc)
    WINDOW forward AS (PARTITION BY metro ORDER BY pos), backward AS (PARTITION BY metro ORDER BY pos DESC)
)
SELECT
    metro, date_utc,
    if(pos - p0 <= 10, coalesce(v0 + (v1 - v0) * (pos - p0) / nullif(p1 - p0, 0), v0), NULL) AS temp_c,
    CASE
        WHEN pos = p0 THEN 'observed'
        WHEN temp_c IS NULL THEN 'missing'
        WHEN p1 IS NULL THEN 'carried'
        ELSE 'interpolated'
    END AS fill_kind
FROM neighbours
