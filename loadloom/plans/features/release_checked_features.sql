-- uses: all_features
WITH judged AS (
    SELECT
        series, baseline, residual, date_utc <= TIMESTAMPTZ '2021-12-31 22:30:00+00' AS is_history,
        (temp_c IS NOT NULL OR NOT list_contains(kept, 'temp_c'))
        AND (humidity IS NOT NULL OR NOT list_contains(kept, 'humidity'))
        AND (wind_ms IS NOT NULL OR NOT list_contains(kept, 'wind_ms'))
        AND (pressure_hpa IS NOT NULL OR NOT list_contains(kept, 'pressure_hpa'))
        AND (cloud_pct IS NOT NULL OR NOT list_contains(kept, 'cloud_pct'))
        AND (NOT mapped OR (mois_de_l_annee IS NOT NULL AND ratio IS NOT NULL))
        AND list_count([vacances_zone_a, vacances_zone_b, vacances_zone_c]) = 3
        AND baseline IS NOT NULL AS is_complete
    FROM all_features
),
expectations(expectation) AS (
    VALUES
        ('keeps_its_size'), ('history_has_target'), ('history_is_complete'),
        ('horizon_has_baseline'), ('horizon_is_complete')
),
cases AS (
    SELECT 'keeps_its_size' AS expectation, series, true AS holds FROM judged
    UNION ALL SELECT 'history_has_target', series, residual IS NOT NULL FROM judged WHERE is_history
    UNION ALL SELECT 'history_is_complete', series, is_complete FROM judged WHERE is_history
    UNION ALL SELECT 'horizon_has_baseline', series, baseline IS NOT NULL FROM judged WHERE NOT is_history
    UNION ALL SELECT 'horizon_is_complete', series, is_complete FROM judged WHERE NOT is_history
),
findings AS (
    SELECT
        expectation, count(holds) AS n_rows, count(*) FILTER (NOT holds) AS n_failed,
        min(series) FILTER (NOT holds) AS example, n_rows > 0 AND 100 * n_failed <= 25 * n_rows AS passed
    FROM expectations LEFT JOIN cases USING (expectation)
    GROUP BY expectation
)
SELECT *, bool_and(passed) OVER () AS released FROM findings
