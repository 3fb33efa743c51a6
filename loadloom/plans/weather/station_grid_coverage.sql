-- uses: current_readings, series_timeline
WITH lengths AS (SELECT series AS nom_reg, count(*) AS length FROM series_timeline GROUP BY series)
SELECT
    nom_reg, numer_sta,
    coalesce(max(length), 0) AS n_timeline,
    count(pos) AS n_aligned,
    count(*) FILTER (pos IS NULL AND epoch_us(r.date_utc) % 1800000000 <> 0) AS n_off_grid,
    count(*) - n_aligned - n_off_grid AS n_outside,
    n_aligned / nullif(n_timeline, 0) AS aligned_share
FROM current_readings r
LEFT JOIN series_timeline t ON t.series = r.nom_reg AND t.date_utc = r.date_utc
LEFT JOIN lengths USING (nom_reg)
WHERE nom_reg IS NOT NULL
GROUP BY nom_reg, numer_sta
