-- uses: all_features
WITH named AS (
    SELECT
        series, date_utc, date_utc <= TIMESTAMPTZ '2021-12-31 22:30:00+00' AS is_history, residual AS label,
        [
            x FOR x IN [
                ('temp_c', temp_c, 'temp_c' IN kept),
                ('humidity', humidity, 'humidity' IN kept),
                ('wind_ms', wind_ms, 'wind_ms' IN kept),
                ('pressure_hpa', pressure_hpa, 'pressure_hpa' IN kept),
                ('cloud_pct', cloud_pct, 'cloud_pct' IN kept),
                ('mois_de_l_annee', mois_de_l_annee, mapped),
                ('ratio', ratio, mapped),
                ('vacances_zone_a', vacances_zone_a::DOUBLE, true),
                ('vacances_zone_b', vacances_zone_b::DOUBLE, true),
                ('vacances_zone_c', vacances_zone_c::DOUBLE, true),
                ('cyclic_hour', cyclic_hour, true),
                ('cyclic_day', cyclic_day, true),
                ('cyclic_week', cyclic_week, true),
                ('cyclic_month', cyclic_month, true),
                ('is_saturday', is_saturday::DOUBLE, true),
                ('is_sunday', is_sunday::DOUBLE, true),
                ('is_winter', is_winter::DOUBLE, true),
                ('baseline', baseline, true)
            ] IF x[3]
        ] AS own
    FROM all_features
)
SELECT series, date_utc, is_history, [x[1] FOR x IN own] AS feature_names, [x[2] FOR x IN own] AS features, label
FROM named
WHERE NOT is_history OR (label IS NOT NULL AND list_count(features) = len(features))
