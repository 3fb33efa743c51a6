-- uses: regional_weather_renormalized, known_loads
WITH pairs AS (
    SELECT
        nom_reg, utc_year, load_mw, load_mw - avg(load_mw) OVER slot AS extra_load,
        greatest(0, 15 - temp_c) - avg(greatest(0, 15 - temp_c)) OVER slot AS extra_cold
    FROM regional_weather_renormalized w JOIN known_loads l ON l.series = w.nom_reg AND l.date_utc = w.date_utc
    WHERE temp_c IS NOT NULL
    WINDOW slot AS (PARTITION BY nom_reg, iso_week, iso_weekday, utc_hour, utc_minute)
), slopes AS (
    SELECT nom_reg, if(sum(extra_cold ^ 2) > 1e-9, regr_slope(extra_load, extra_cold), NULL) AS mw_per_degree
    FROM pairs
    GROUP BY nom_reg
)
SELECT
    nom_reg, utc_year, count(*) AS n_pairs, avg(load_mw) AS mean_mw, avg(extra_cold) AS extra_cold_c, mw_per_degree,
    avg(load_mw - coalesce(mw_per_degree, 0) * extra_cold) AS normalized_mw
FROM pairs JOIN slopes USING (nom_reg)
GROUP BY nom_reg, utc_year, mw_per_degree
