-- The days that next_day_max_temperature predicts.
-- uses: kept_days
WITH plausible AS (SELECT * FROM kept_days WHERE temperature_max_c BETWEEN -20 AND 60)
SELECT today.municipality_id, today.weather_date, today.temperature_max_c::DOUBLE AS actual_max_c,
       eve.temperature_max_c::DOUBLE AS previous_max_c
FROM plausible today JOIN plausible eve
  ON eve.municipality_id = today.municipality_id AND eve.weather_date = today.weather_date - 1
WHERE today.weather_date >= '2025-04-01'
