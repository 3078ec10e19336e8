-- uses: loaded_hours
SELECT municipality_id, municipality, province, municipality_type, recorded_at, weather_date,
       COLUMNS(['temperature_c', 'precipitation_mm', 'windspeed_kmh'])::DOUBLE, humidity_pct, cloudcover_pct,
       COLUMNS(['visibility_m', 'uv_index', 'surface_pressure_hpa'])::DOUBLE, is_rainy, is_daytime
FROM loaded_hours
