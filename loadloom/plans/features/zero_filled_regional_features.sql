-- uses: build_regional_features, zero_filled_baseline, kept_measures
SELECT f.* REPLACE (
    if('temp_c' IN kept, coalesce(temp_c, 0), NULL) AS temp_c,
    if('humidity' IN kept, coalesce(humidity, 0), NULL) AS humidity,
    if('wind_ms' IN kept, coalesce(wind_ms, 0), NULL) AS wind_ms,
    if('pressure_hpa' IN kept, coalesce(pressure_hpa, 0), NULL) AS pressure_hpa,
    if('cloud_pct' IN kept, coalesce(cloud_pct, 0), NULL) AS cloud_pct,
    if('altitude' IN kept, coalesce(altitude, 0), NULL) AS altitude,
    z.baseline AS baseline,
    z.residual AS residual
)
FROM build_regional_features f
JOIN zero_filled_baseline z ON z.nom_reg = f.series AND z.date_utc = f.date_utc
JOIN kept_measures USING (nom_reg)
