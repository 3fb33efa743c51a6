-- uses: current_readings, series_timeline
WITH walk AS (
    SELECT
        nom_reg, numer_sta, date_utc, pos, temp_c,
        count(temp_c) OVER (PARTITION BY nom_reg, numer_sta ORDER BY pos) AS heard,
        count(*) OVER (PARTITION BY nom_reg, numer_sta) AS length
    FROM (SELECT DISTINCT nom_reg, numer_sta FROM current_readings)
    JOIN series_timeline ON series = nom_reg
    LEFT JOIN current_readings USING (nom_reg, numer_sta, date_utc)
)
SELECT
    nom_reg, numer_sta, min(date_utc) AS first_utc, max(date_utc) AS last_utc, count(*) AS n_rows,
    CASE
        WHEN count(*) = length THEN 'whole'
        WHEN min(pos) = 1 THEN 'leading'
        WHEN max(pos) = length THEN 'trailing'
        ELSE 'inner'
    END AS kind
FROM walk
WHERE temp_c IS NULL
GROUP BY nom_reg, numer_sta, heard, length
HAVING count(*) > 10
