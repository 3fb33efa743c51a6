-- uses: current_readings
SELECT
    numer_sta,
    count(*) OVER station AS n_readings,
    count(temp_c) OVER station AS n_temps,
    avg(temp_c) OVER station AS mean_temp_c,
    date_utc AS latest_utc, obs_id AS latest_obs_id, nom_reg, temp_c AS latest_temp_c
FROM current_readings
WINDOW station AS (PARTITION BY numer_sta)
QUALIFY date_utc = max(date_utc) OVER station
