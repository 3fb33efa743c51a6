-- uses: current_readings
WITH compared AS (
    SELECT
        nom_reg, numer_sta, year(make_timestamp(epoch_us(date_utc)))::INT AS utc_year,
        temp_c - avg(temp_c) OVER peers AS difference
    FROM current_readings
    WHERE nom_reg IS NOT NULL AND temp_c IS NOT NULL
    WINDOW peers AS (
        PARTITION BY nom_reg, date_utc ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY count(temp_c) OVER peers >= 2
)
SELECT
    nom_reg, numer_sta, utc_year, count(*) AS n_compared, avg(difference) AS bias_c,
    stddev_pop(difference) AS spread_c, count(*) FILTER (abs(difference) > 10.000001) AS n_far
FROM compared
GROUP BY ALL
