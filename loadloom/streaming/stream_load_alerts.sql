-- uses: known_loads
WITH settled AS (
    SELECT series, iso_week, iso_weekday, utc_hour, utc_minute, avg(load_mw) AS baseline
    FROM known_loads
    WHERE date_utc <= TIMESTAMPTZ '2020-12-31 22:30:00+00'
    GROUP BY ALL
)
SELECT series, date_utc, load_id, load_mw, baseline, if(load_mw > baseline, 'high', 'low') AS direction
FROM known_loads JOIN settled USING (series, iso_week, iso_weekday, utc_hour, utc_minute)
WHERE date_utc > TIMESTAMPTZ '2020-12-31 22:30:00+00' AND abs(load_mw - baseline) > 0.25 * abs(baseline) + 1e-6
