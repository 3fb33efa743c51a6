-- uses: regional_weighted_weather, timeline_slots
SELECT
    nom_reg, w.date_utc,
    coalesce(load_mw * ratio_sum, 0) AS weighted_load,
    avg(weighted_load) OVER (PARTITION BY nom_reg, iso_week, iso_weekday, utc_hour, utc_minute) AS baseline,
    weighted_load - baseline AS residual
FROM regional_weighted_weather w JOIN timeline_slots t ON t.series = w.nom_reg AND t.date_utc = w.date_utc
