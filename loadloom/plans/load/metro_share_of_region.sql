-- uses: known_loads
SELECT
    metro, part.utc_year, nom_reg, count(*) AS n_pairs,
    sum(part.load_mw) / nullif(sum(whole.load_mw), 0) AS share,
    count(*) FILTER (part.load_mw > whole.load_mw) AS n_above_region
FROM metro_stations
JOIN known_loads part ON part.series = metro
JOIN known_loads whole ON whole.series = nom_reg AND whole.date_utc = part.date_utc
GROUP BY ALL
