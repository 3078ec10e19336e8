-- uses: kept_days, loaded_days
SELECT municipality_id, weather_date, municipality, province,
       COLUMNS(['temperature_max_c', 'temperature_min_c', 'precipitation_sum_mm'])::DOUBLE, weathercode, origin
FROM (
    SELECT *, 'existing' AS origin FROM kept_days
    UNION ALL BY NAME
    SELECT *, 'inserted' AS origin FROM loaded_days ANTI JOIN kept_days USING (municipality_id, weather_date)
)
