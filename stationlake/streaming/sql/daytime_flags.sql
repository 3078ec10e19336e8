SELECT DISTINCT fetch_id, municipality_id, recorded_at, temperature_c::DOUBLE AS temperature_c, weathercode,
       CASE WHEN sunrise_at IS NOT NULL AND sunset_at IS NOT NULL
            THEN recorded_at BETWEEN sunrise_at AND sunset_at END AS is_daytime
FROM hourly_readings JOIN daily_readings USING (fetch_id, municipality_id)
WHERE weather_date = recorded_at::DATE
