-- uses: regional_weather_renormalized, known_loads
WITH trials AS (
    SELECT nom_reg, temp_c, load_mw, unnest(range(20, 41)) / 2 AS threshold_c
    FROM regional_weather_renormalized w JOIN known_loads l ON l.series = w.nom_reg AND l.date_utc = w.date_utc
    WHERE temp_c IS NOT NULL
), fits AS (
    SELECT
        nom_reg, count(*) AS n_pairs, threshold_c,
        regr_intercept(load_mw, greatest(0, threshold_c - temp_c)) AS base_mw,
        regr_slope(load_mw, greatest(0, threshold_c - temp_c)) AS mw_per_degree
    FROM trials
    GROUP BY ALL
    HAVING count(*) FILTER (threshold_c - temp_c > 0.001) >= 30
        AND count(*) FILTER (temp_c - threshold_c > 0.001) >= 30
), errors AS (
    SELECT fits.*, sqrt(avg((load_mw - base_mw - mw_per_degree * greatest(0, threshold_c - temp_c)) ^ 2)) AS rmse_mw
    FROM fits JOIN trials USING (nom_reg, threshold_c)
    GROUP BY ALL
)
SELECT *
FROM (SELECT * FROM errors QUALIFY rmse_mw <= min(rmse_mw) OVER (PARTITION BY nom_reg) + 1e-6)
QUALIFY threshold_c = min(threshold_c) OVER (PARTITION BY nom_reg)
