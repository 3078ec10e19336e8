SELECT feed, date_trunc('hour', fetched_at) AS window_start, count(*) AS readings,
       count(*) - count(temperature_c) AS missing_temperature,
       count(*) FILTER (temperature_c NOT BETWEEN -20 AND 60) AS bad_temperature,
       count(*) FILTER (humidity_pct NOT BETWEEN 0 AND 100) AS bad_humidity,
       count(*) FILTER (precipitation_mm < 0 OR windspeed_kmh < 0 OR uv_index < 0) AS negative_values,
       count(*) FILTER (loaded_at > fetched_at + INTERVAL 24 HOUR) AS delayed
FROM hourly_readings GROUP BY ALL
