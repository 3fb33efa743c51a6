-- uses: baseline_forecast, predict_from_saved_models, template_instants
WITH cells AS (
    SELECT
        series, b.series_level IS NOT NULL AS in_old, m.series_level IS NOT NULL AS in_new,
        if(is_handed_in, b.forecast_mw, NULL) AS old_mw, if(is_handed_in, m.forecast_mw, NULL) AS new_mw,
        new_mw - old_mw AS shift
    FROM baseline_forecast b
    FULL JOIN predict_from_saved_models m USING (series, date_utc)
    LEFT JOIN (SELECT DISTINCT date_utc, true AS is_handed_in FROM template_instants) USING (date_utc)
)
SELECT
    series, bool_or(in_old) AS in_old, bool_or(in_new) AS in_new, count(shift) AS n_compared,
    count(*) FILTER (abs(shift) > 1e-6) AS n_changed, count(new_mw) - count(shift) AS n_added,
    count(old_mw) - count(shift) AS n_withdrawn, avg(shift) AS mean_shift_mw, max(abs(shift)) AS max_shift_mw
FROM cells
GROUP BY series
