-- uses: loaded_days
SELECT municipality_id, municipality, province, municipality_type, weather_date,
       COLUMNS(['elevation_m', 'temperature_max_c', 'temperature_min_c'])::DOUBLE,
       (temperature_max_c - temperature_min_c)::DOUBLE AS temperature_range_c,
       COLUMNS(['precipitation_sum_mm', 'windspeed_max_kmh'])::DOUBLE, sunrise_at, sunset_at,
       daylight_duration_s::DOUBLE AS daylight_duration_s,
       round(daylight_duration_s / 36)::BIGINT / 100 AS daylight_duration_h, weathercode, weather_description
FROM loaded_days
