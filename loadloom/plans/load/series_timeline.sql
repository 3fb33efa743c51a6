-- uses: current_loads
WITH instants AS (
    SELECT series, date_utc FROM load_history
    UNION
    SELECT series, unnest((SELECT list(date_utc) FROM forecast_horizon))
    FROM (SELECT DISTINCT series FROM load_history)
)
SELECT
    series, date_utc,
    row_number() OVER (PARTITION BY series ORDER BY date_utc) AS pos,
    load_mw,
    date_utc <= TIMESTAMPTZ '2021-12-31 22:30:00+00' AS is_history
FROM instants LEFT JOIN current_loads USING (series, date_utc)
