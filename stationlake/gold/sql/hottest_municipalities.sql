-- uses: days=kept_days
SELECT weather_date, municipality_id, municipality, province, municipality_type,
       COLUMNS(['temperature_max_c', 'temperature_min_c'])::DOUBLE,
       (temperature_max_c - temperature_min_c)::DOUBLE AS temperature_range_c, weathercode, weather_description,
       rank() OVER (PARTITION BY weather_date ORDER BY temperature_max_c DESC NULLS FIRST) AS temp_rank
FROM days
