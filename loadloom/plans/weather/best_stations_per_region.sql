-- uses: current_readings, known_loads
WITH stations AS (
    SELECT nom_reg, numer_sta, count(*) AS n_pairs, corr(temp_c, load_mw) AS correlation
    FROM current_readings r JOIN known_loads l ON l.series = r.nom_reg AND l.date_utc = r.date_utc
    WHERE temp_c IS NOT NULL
    GROUP BY nom_reg, numer_sta
    HAVING count(*) >= 30 AND min(temp_c) < max(temp_c) AND min(load_mw) < max(load_mw)
)
SELECT
    nom_reg,
    (row_number() OVER (PARTITION BY nom_reg ORDER BY round(correlation, 9), numer_sta))::INT AS station_rank,
    numer_sta, n_pairs, correlation
FROM stations
QUALIFY station_rank <= 3
