-- uses: city_comparison
SELECT * FROM city_comparison WHERE weather_date = (SELECT max(weather_date) FROM daily_readings)
