-- The forecasts that forecast_bias_correction corrects.
WITH firsts AS (
    SELECT municipality_id, weather_date, feed, first(temperature_max_c ORDER BY fetch_id)::DOUBLE AS degrees
    FROM daily_readings GROUP BY ALL HAVING degrees BETWEEN -20 AND 60
)
SELECT municipality_id, weather_date, forecast.degrees AS forecast_max_c, archive.degrees AS archive_max_c
FROM (SELECT * FROM firsts WHERE feed = 'forecast') forecast
LEFT JOIN (SELECT * FROM firsts WHERE feed = 'archive') archive USING (municipality_id, weather_date)
WHERE weather_date >= '2025-04-15'
