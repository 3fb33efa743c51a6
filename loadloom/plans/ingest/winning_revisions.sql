-- The last delivered load per series and instant, and how many files give one.
-- uses: ingest_wide_load_files
SELECT
    series, date_utc,
    last(load_mw ORDER BY c.file_id, line_no, column_no) AS load_mw,
    max(c.file_id) AS file_id,
    count(DISTINCT c.file_id) AS n_files
FROM ingest_wide_load_files c
WHERE c.load_mw IS NOT NULL
GROUP BY series, date_utc
