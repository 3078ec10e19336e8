-- What the silver tables of a load hold per place and date.
-- uses: loaded_hours, loaded_days
SELECT municipality_id, weather_date, coalesce(n, 0) AS hour_count, coalesce(rainy, 0) AS rainy_hours,
       coalesce(daytime, 0) AS daytime_hours, degrees::DOUBLE AS temperature_sum_c,
       record_id IS NOT NULL AS has_day, temperature_max_c::DOUBLE AS temperature_max_c,
       precipitation_sum_mm::DOUBLE AS precipitation_sum_mm, weather_description
FROM (
    SELECT municipality_id, weather_date, count(*) AS n, count(*) FILTER (is_rainy) AS rainy,
           count(*) FILTER (is_daytime) AS daytime, sum(temperature_c) AS degrees
    FROM loaded_hours GROUP BY ALL
) FULL JOIN loaded_days USING (municipality_id, weather_date)
