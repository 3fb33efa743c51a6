-- Every line of the load files with its fields, its file's header, its instant and its status.
WITH trimmed AS (
    SELECT file_id, line_no, regexp_replace(line_text, '\r$', '') AS text FROM load_files
), split AS (
    SELECT
        *,
        [
            if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(',' || text, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)
        ] AS fields
    FROM trimmed
)
SELECT
    file_id, line_no, fields, header,
    CASE WHEN regexp_full_match(
        fields[1], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-8]):[0-5]\d)?'
    ) THEN try_cast(fields[1] || if(length(fields[1]) = 19, 'Z', '') AS TIMESTAMPTZ) END AS date_utc,
    CASE
        WHEN line_no = 0 THEN 'header'
        WHEN text = '' THEN 'blank'
        WHEN header IS NULL OR len(header) <> len(fields) THEN 'wrong_width'
        WHEN date_utc IS NULL THEN 'bad_date'
        ELSE 'valid'
    END AS status
FROM split LEFT JOIN (SELECT file_id, fields AS header FROM split WHERE line_no = 0) USING (file_id)
