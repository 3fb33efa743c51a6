-- uses: known_loads
SELECT series, iso_week, iso_weekday, utc_hour, utc_minute, count(*) AS n_loads, avg(load_mw) AS baseline
FROM known_loads
GROUP BY ALL
