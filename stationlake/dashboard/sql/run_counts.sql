-- The row of dashboard_run_stats without its clock reading.
-- uses: latest_weather
SELECT '2025-04-30' AS date, count(*) AS total_municipalities, count(DISTINCT province) AS total_provinces,
       (SELECT count(*) FROM latest_weather) AS municipalities_today,
       (SELECT count(DISTINCT weather_date) FROM daily_readings) AS days_of_history,
       (SELECT count(DISTINCT (municipality_id, recorded_at)) FROM hourly_readings) AS silver_hourly_rows,
       (SELECT count(DISTINCT (municipality_id, weather_date)) FROM daily_readings) AS silver_daily_rows,
       (SELECT count(DISTINCT fetch_id) FROM hourly_readings)
           + (SELECT count(DISTINCT fetch_id) FROM daily_readings) AS bronze_rows
FROM dim_municipalities
