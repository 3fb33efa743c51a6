-- uses: known_loads
SELECT
    series, own.date_utc, isoyear(own.wall)::INT AS iso_year, own.load_mw,
    count(*) FILTER (isoyear(other.wall) <> isoyear(own.wall)) AS n_others,
    avg(other.load_mw) FILTER (isoyear(other.wall) <> isoyear(own.wall)) AS baseline,
    own.load_mw - baseline AS residual
FROM known_loads own JOIN known_loads other USING (series, iso_week, iso_weekday, utc_hour, utc_minute)
GROUP BY series, own.date_utc, own.wall, own.load_mw
