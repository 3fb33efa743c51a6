-- The distinct instants of the horizon, with their UTC calendar fields.
SELECT DISTINCT
    date_utc,
    make_timestamp(epoch_us(date_utc)) AS wall,
    year(wall)::INT AS utc_year,
    month(wall)::INT AS utc_month,
    week(wall)::INT AS iso_week,
    isodow(wall)::INT AS iso_weekday,
    hour(wall)::INT AS utc_hour,
    minute(wall)::INT AS utc_minute
FROM forecast_horizon
