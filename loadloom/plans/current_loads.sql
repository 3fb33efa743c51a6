-- The record with the highest id per series and instant, with NaN as null.
SELECT load_id, series, date_utc, if(isnan(load_mw), NULL, load_mw) AS load_mw
FROM load_history
QUALIFY row_number() OVER (PARTITION BY series, date_utc ORDER BY load_id DESC) = 1
