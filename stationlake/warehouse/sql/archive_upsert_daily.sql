SELECT municipality_id, weather_date, fetch_id, feed,
       COLUMNS(['temperature_max_c', 'temperature_min_c', 'precipitation_sum_mm'])::DOUBLE,
       CASE WHEN loaded_at < '2025-04-15' THEN 'unchanged'
            WHEN min(loaded_at) OVER place_day < '2025-04-15' THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM daily_readings
WINDOW place_day AS (PARTITION BY municipality_id, weather_date)
QUALIFY row_number() OVER (place_day ORDER BY feed = 'archive' DESC, fetched_at DESC, fetch_id DESC) = 1
