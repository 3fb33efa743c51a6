-- The template's rows, each with the instant that its date text denotes, if any.
SELECT
    *,
    CASE WHEN regexp_full_match(
        date_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-8]):[0-5]\d)?'
    ) THEN try_cast(date_text || if(length(date_text) = 19, 'Z', '') AS TIMESTAMPTZ) END AS date_utc
FROM forecast_template
