-- uses: load_file_lines
WITH cells AS (
    SELECT
        file_id, line_no, unnest(range(1, len(fields)))::INT AS column_no, unnest(header[2:]) AS series,
        date_utc, unnest(fields[2:]) AS cell
    FROM load_file_lines
    WHERE status = 'valid'
)
SELECT * EXCLUDE cell, make_timestamp(epoch_us(date_utc)) AS wall_clock, try_cast(cell AS DOUBLE) AS load_mw
FROM cells
WHERE regexp_full_match(cell, '|NA|-?\d+(\.\d+)?')
