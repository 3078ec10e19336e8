-- uses: province_summary
SELECT weather_date, province, total_municipalities, avg_temp_c, max_temp_c, min_temp_c, total_precipitation_mm
FROM province_summary
WHERE weather_date = (SELECT max(weather_date) FROM daily_readings)
