-- uses: current_loads
WITH walk AS (
    SELECT *, count(load_mw) OVER track AS seen, lag(load_mw) OVER track AS prior, lead(load_mw) OVER track AS later
    FROM current_loads
    WINDOW track AS (PARTITION BY series ORDER BY date_utc)
)
SELECT
    series, min(date_utc) AS first_utc, max(date_utc) AS last_utc, count(*) AS n_rows,
    max(prior) AS before_mw, max(later) AS after_mw
FROM walk
WHERE load_mw IS NULL
GROUP BY series, seen
