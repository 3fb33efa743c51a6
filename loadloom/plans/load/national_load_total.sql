-- uses: current_loads
WITH regions AS (SELECT * FROM current_loads WHERE NOT contains(series, 'Métropole')), sums AS (
    SELECT
        date_utc,
        (SELECT count(DISTINCT series) FROM regions) AS n_regions,
        count(load_mw) AS n_reporting,
        sum(load_mw) AS partial_mw
    FROM regions
    GROUP BY date_utc
)
SELECT *, if(n_reporting = n_regions, partial_mw, NULL) AS total_mw FROM sums
