-- The counts that approx_reporting_locations estimates.
SELECT d.*, count(DISTINCT municipality_id) FILTER (r.weather_date = d.weather_date) AS places_today,
       count(DISTINCT municipality_id) AS places_7d,
       count(DISTINCT municipality_id) FILTER (precipitation_sum_mm > 0) AS rainy_places_7d
FROM (SELECT DISTINCT province, weather_date FROM daily_readings) d
JOIN daily_readings r ON r.province = d.province AND r.weather_date BETWEEN d.weather_date - 6 AND d.weather_date
GROUP BY ALL
