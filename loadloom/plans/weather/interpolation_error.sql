-- uses: measure_neighbours
WITH errors AS (
    SELECT *, (t1 - t0) / 3600e6 AS hours, abs(value - v0 - (v1 - v0) * (t - t0) / (t1 - t0)) AS miss
    FROM measure_neighbours
    WHERE t0 IS NOT NULL AND t1 IS NOT NULL
)
SELECT
    numer_sta, measure,
    CASE
        WHEN hours <= 2 THEN 'up_to_2h'
        WHEN hours <= 6 THEN 'up_to_6h'
        WHEN hours <= 24 THEN 'up_to_24h'
        ELSE 'longer'
    END AS span,
    count(*) AS n_values, avg(miss) AS mean_error, max(miss) AS max_error
FROM errors
GROUP BY ALL
