-- uses: records=forecast_envelopes, hours=loaded_hours, days=loaded_days, city_comparison
SELECT municipality_id, municipality, province, municipality_type, weather_date, temperature_max_c, avg_temp_c,
       total_rain_mm, rainy_hours, weather_description, temp_rank_in_province, temp_rank_national
FROM city_comparison
