-- The first-loaded reading of each place and time.
SELECT *, recorded_at::DATE AS weather_date
FROM hourly_readings
QUALIFY row_number() OVER (PARTITION BY municipality_id, recorded_at ORDER BY fetch_id) = 1
