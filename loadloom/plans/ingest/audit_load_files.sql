-- uses: load_file_lines, ingest_wide_load_files
WITH lines AS (
    SELECT
        file_id,
        coalesce(max(len(header)) - 1, 0)::INT AS n_series,
        count(*) FILTER (status = 'blank') AS n_blank,
        count(*) FILTER (status = 'wrong_width') AS n_wrong_width,
        count(*) FILTER (status = 'bad_date') AS n_bad_date,
        count(*) FILTER (status = 'valid') AS n_valid,
        min(date_utc) FILTER (status = 'valid') AS first_utc,
        max(date_utc) FILTER (status = 'valid') AS last_utc
    FROM load_file_lines
    GROUP BY file_id
), cells AS (
    SELECT file_id, count(*) AS accepted, count(load_mw) AS numbers FROM ingest_wide_load_files GROUP BY file_id
), contents AS (
    SELECT file_id, list((line_no, line_text) ORDER BY line_no) AS content FROM load_files GROUP BY file_id
)
SELECT
    file_id, n_series, n_blank, n_wrong_width, n_bad_date, n_valid,
    coalesce(accepted - numbers, 0) AS n_missing_cells,
    n_valid * n_series - coalesce(accepted, 0) AS n_bad_cells,
    first_utc, last_utc,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM lines JOIN contents USING (file_id) LEFT JOIN cells USING (file_id)
