-- uses: timeline_slots
SELECT
    series, date_utc, utc_year, utc_month, iso_week, iso_weekday, utc_hour, utc_minute,
    sin(2 * pi() * utc_hour / 24) AS cyclic_hour,
    sin(2 * pi() * iso_weekday / 7) AS cyclic_day,
    sin(2 * pi() * iso_week / 52) AS cyclic_week,
    sin(2 * pi() * utc_month / 12) AS cyclic_month,
    iso_weekday = 6 AS is_saturday,
    iso_weekday = 7 AS is_sunday,
    utc_month NOT BETWEEN 5 AND 10 AS is_winter,
    (utc_year - min(utc_year) OVER own) / nullif(max(utc_year) OVER own - min(utc_year) OVER own, 0) AS year_scaled,
    vacances_zone_a, vacances_zone_b, vacances_zone_c
FROM timeline_slots LEFT JOIN school_holidays ON date_day = wall::DATE AND date_day >= DATE '2017-02-13'
WINDOW own AS (PARTITION BY series)
