-- uses: days=kept_days
SELECT weather_date, municipality_id, municipality, province, municipality_type,
       precipitation_sum_mm::DOUBLE AS precipitation_sum_mm,
       COLUMNS(['temperature_max_c', 'temperature_min_c', 'windspeed_max_kmh'])::DOUBLE,
       weathercode, weather_description,
       rank() OVER (PARTITION BY weather_date ORDER BY precipitation_sum_mm DESC) AS rain_rank
FROM days
WHERE precipitation_sum_mm > 0
