-- uses: kept_days
WITH rain AS (SELECT municipality_id, weather_date, greatest(precipitation_sum_mm, 0)::DOUBLE AS rain_mm FROM kept_days)
SELECT today.*, sum(earlier.rain_mm * pow(0.9, today.weather_date - earlier.weather_date)) AS rain_index_mm
FROM rain today JOIN rain earlier
  ON earlier.municipality_id = today.municipality_id AND earlier.weather_date <= today.weather_date
GROUP BY ALL
