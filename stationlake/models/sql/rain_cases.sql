-- The days that next_day_rain_probability predicts.
-- uses: kept_days
WITH measured AS (SELECT * FROM kept_days WHERE precipitation_sum_mm >= 0)
SELECT today.municipality_id, today.weather_date, today.precipitation_sum_mm > 0 AS rained
FROM measured today JOIN measured eve
  ON eve.municipality_id = today.municipality_id AND eve.weather_date = today.weather_date - 1
WHERE today.weather_date >= '2025-04-01'
