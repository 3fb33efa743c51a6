-- uses: current_loads
WITH steps AS (
    SELECT series, epoch_us(date_utc) AS here, lead(epoch_us(date_utc)) OVER track AS there
    FROM current_loads
    WINDOW track AS (PARTITION BY series ORDER BY date_utc)
), instants AS (
    SELECT series, date_utc, load_mw FROM current_loads
    UNION ALL
    SELECT series, make_timestamptz(unnest(range((here // 1800000000 + 1) * 1800000000, there, 1800000000))), NULL
    FROM steps WHERE there - here <= 86400e6
), baselines AS (
    SELECT *, avg(load_mw) OVER (PARTITION BY series, week(utc), isodow(utc), hour(utc), minute(utc)) AS baseline
    FROM (SELECT *, date_utc AT TIME ZONE 'UTC' AS utc FROM instants)
), walk AS (
    SELECT
        *, epoch_us(date_utc) AS now,
        if(load_mw IS NULL, NULL, {'moment': now, 'residual': load_mw - baseline}) AS known
    FROM baselines
), gaps AS (
    SELECT *, lag(known IGNORE NULLS) OVER track AS a, lead(known IGNORE NULLS) OVER track AS b
    FROM walk
    WINDOW track AS (PARTITION BY series ORDER BY date_utc)
    QUALIFY load_mw IS NULL
), bridges AS (
    SELECT *, CASE WHEN b.moment - a.moment <= 86400e6
        THEN a.residual + (b.residual - a.residual) * (now - a.moment) / (b.moment - a.moment) END AS bridge
    FROM gaps
)
SELECT
    series, date_utc, baseline + coalesce(bridge, 0) AS estimate_mw,
    CASE WHEN baseline IS NULL THEN 'none' WHEN bridge IS NULL THEN 'baseline' ELSE 'bridged' END AS method
FROM bridges
