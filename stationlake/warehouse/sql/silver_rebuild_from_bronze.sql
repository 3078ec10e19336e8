-- uses: accepted=fetches_in_time_order, day_inventory
SELECT municipality_id, weather_date, hour_count, daytime_hours, rainy_hours, temperature_sum_c, has_day,
       temperature_max_c, weather_description
FROM day_inventory
