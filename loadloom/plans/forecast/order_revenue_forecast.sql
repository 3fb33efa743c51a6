WITH sales AS (
    SELECT r_name AS series, o_orderdate::DATE AS day, sum(round(o_totalprice * 100)::BIGINT) AS cents
    FROM orders
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    JOIN region ON r_regionkey = n_regionkey
    WHERE isfinite(o_totalprice)
    GROUP BY ALL
), days AS (
    SELECT r_name AS series, unnest(generate_series(DATE '1995-01-01', DATE '2001-08-01', INTERVAL 1 DAY))::DATE AS day
    FROM region
), forecasts AS (
    SELECT
        series, day AS forecast_day,
        round(
            avg(coalesce(cents, 0)) FILTER (year(day) < 2001) OVER (PARTITION BY series, week(day), isodow(day))
        )::BIGINT AS forecast_cents
    FROM days LEFT JOIN sales USING (series, day)
    QUALIFY year(day) = 2001
)
SELECT * FROM forecasts
UNION ALL
SELECT 'TOTAL', forecast_day, sum(forecast_cents)::BIGINT FROM forecasts GROUP BY forecast_day
