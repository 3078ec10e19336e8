-- uses: accepted=fetches_in_load_order, offered_days
SELECT dense_rank() OVER (ORDER BY arrival) - 1 AS fetch_id,
       municipality_id, municipality, province, municipality_type, weather_date,
       COLUMNS(['elevation_m', 'temperature_max_c', 'temperature_min_c'])::DOUBLE,
       COLUMNS(['precipitation_sum_mm', 'windspeed_max_kmh'])::DOUBLE, sunrise_at, sunset_at,
       daylight_duration_s::DOUBLE AS daylight_duration_s, weathercode,
       if(starts_with(file_name, 'weather_historical_'), 'archive', 'forecast') AS feed, fetched_at
FROM offered_days JOIN (SELECT record_id, fetched_at FROM accepted) USING (record_id)
QUALIFY row_number() OVER (PARTITION BY record_id, weather_date ORDER BY position) = 1
