SELECT max(weather_date) AS latest_date FROM daily_readings
