-- uses: current_loads
WITH days AS (
    SELECT *, timezone('Europe/Paris', date_utc)::DATE AS local_day
    FROM current_loads
    WHERE epoch_us(date_utc) % 1800000000 = 0
)
SELECT
    series, local_day,
    ((
        epoch(timezone('Europe/Paris', (local_day + 1)::TIMESTAMP))
        - epoch(timezone('Europe/Paris', local_day::TIMESTAMP))
    ) / 1800)::INT AS n_expected,
    count(load_mw) AS n_loads, sum(load_mw) / 2 AS energy_mwh, min(load_mw) AS low_mw, max(load_mw) AS peak_mw,
    first(date_utc ORDER BY load_mw DESC, date_utc) FILTER (load_mw IS NOT NULL) AS peak_utc
FROM days
GROUP BY series, local_day
