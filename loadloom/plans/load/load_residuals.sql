-- uses: timeline_slots, seasonal_baseline
SELECT series, date_utc, load_mw, baseline, load_mw - baseline AS residual
FROM timeline_slots LEFT JOIN seasonal_baseline USING (series, iso_week, iso_weekday, utc_hour, utc_minute)
