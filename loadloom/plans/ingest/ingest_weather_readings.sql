-- uses: current_readings, department_weights
SELECT
    numer_sta, date_utc, obs_id, code_dep, nom_reg,
    temp_c, humidity, wind_ms, pressure_hpa, cloud_pct, altitude, mois_de_l_annee, ratio
FROM current_readings LEFT JOIN department_weights ON coddep = code_dep
