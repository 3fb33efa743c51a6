-- uses: known_loads
WITH errors AS (
    SELECT series, own.utc_year, avg(other.load_mw) FILTER (other.utc_year < own.utc_year) - own.load_mw AS miss
    FROM known_loads own JOIN known_loads other USING (series, iso_week, iso_weekday, utc_hour, utc_minute)
    GROUP BY series, own.date_utc, own.utc_year, own.load_mw
)
SELECT
    series, utc_year, count(*) AS n_loads, count(miss) AS n_scored,
    avg(miss) AS bias_mw, avg(abs(miss)) AS mae_mw, sqrt(avg(miss * miss)) AS rmse_mw
FROM errors
GROUP BY ALL
