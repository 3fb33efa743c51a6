-- uses: known_loads
WITH flags AS (
    SELECT date_day, right(zone_name, 1) AS holiday_zone, flag
    FROM school_holidays
    UNPIVOT (flag FOR zone_name IN (vacances_zone_a, vacances_zone_b, vacances_zone_c))
    WHERE date_day >= DATE '2017-02-13'
), slots AS (
    SELECT series, holiday_zone, avg(load_mw) FILTER (flag) AS holiday, avg(load_mw) FILTER (NOT flag) AS ordinary
    FROM known_loads JOIN flags ON date_day = wall::DATE
    GROUP BY series, holiday_zone, iso_week, iso_weekday, utc_hour, utc_minute
    HAVING count(DISTINCT flag) = 2
)
SELECT
    series, holiday_zone, count(*) AS n_slots, avg(holiday - ordinary) AS effect_mw, avg(ordinary) AS ordinary_mw
FROM slots
GROUP BY ALL
