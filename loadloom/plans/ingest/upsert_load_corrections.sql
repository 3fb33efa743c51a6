-- uses: current_loads, winning_revisions
SELECT
    series, date_utc, coalesce(r.load_mw, s.load_mw) AS load_mw, s.load_mw AS previous_mw,
    CASE
        WHEN load_id IS NULL THEN 'inserted'
        WHEN r.load_mw IS NOT NULL AND r.load_mw IS DISTINCT FROM s.load_mw THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM current_loads s FULL JOIN winning_revisions r USING (series, date_utc)
