-- uses: current_readings, department_weights
WITH stations AS (
    SELECT nom_reg, numer_sta, code_dep
    FROM current_readings
    WHERE nom_reg IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nom_reg, numer_sta ORDER BY date_utc DESC) = 1
), weighted AS (
    SELECT *, count(*) OVER department AS neighbours, row_number() OVER department AS nth
    FROM stations LEFT JOIN department_weights ON code_dep = coddep
    WINDOW department AS (PARTITION BY nom_reg, code_dep)
), regions AS (
    SELECT
        nom_reg,
        count(*) AS n_stations,
        count(*) - count(ratio) AS n_unweighted,
        count(code_dep) FILTER (neighbours > 1) AS n_sharing,
        coalesce(sum(ratio), 0) AS ratio_sum,
        coalesce(sum(ptot) FILTER (nth = 1), 0)::BIGINT AS station_ptot
    FROM weighted
    GROUP BY nom_reg
)
SELECT *, station_ptot / (SELECT nullif(sum(ptot), 0) FROM region_census WHERE reg = nom_reg) AS coverage
FROM regions
