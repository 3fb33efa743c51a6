-- uses: known_loads
WITH regions AS (
    SELECT
        *,
        sum(load_mw) OVER (PARTITION BY date_utc) AS national_mw,
        max(load_mw) OVER (PARTITION BY series, utc_year) AS own_peak_mw
    FROM known_loads
    WHERE NOT contains(series, 'Métropole')
)
SELECT
    utc_year,
    (dense_rank() OVER (PARTITION BY utc_year ORDER BY round(national_mw, 6) DESC, date_utc))::INT AS peak_rank,
    series, date_utc, national_mw, load_mw, load_mw / nullif(national_mw, 0) AS share, own_peak_mw
FROM regions
QUALIFY peak_rank <= 5
