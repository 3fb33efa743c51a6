-- The current loads that are not missing, with their UTC calendar fields.
-- uses: current_loads
SELECT
    *,
    make_timestamp(epoch_us(date_utc)) AS wall,
    year(wall)::INT AS utc_year,
    month(wall)::INT AS utc_month,
    week(wall)::INT AS iso_week,
    isodow(wall)::INT AS iso_weekday,
    hour(wall)::INT AS utc_hour,
    minute(wall)::INT AS utc_minute
FROM current_loads
WHERE load_mw IS NOT NULL
