-- uses: kept_hours
SELECT municipality_id, weather_date,
       round(sum(temperature_c) * 100 / count(temperature_c))::BIGINT / 100 AS avg_temp_c,
       max(temperature_c)::DOUBLE AS max_temp_c, min(temperature_c)::DOUBLE AS min_temp_c,
       sum(precipitation_mm)::DOUBLE AS total_precipitation_mm,
       count(*) FILTER (precipitation_mm > 0) AS rainy_hours, count(*) AS total_readings
FROM kept_hours GROUP BY ALL
