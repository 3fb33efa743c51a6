-- uses: seasonal_baseline
SELECT * FROM seasonal_baseline
