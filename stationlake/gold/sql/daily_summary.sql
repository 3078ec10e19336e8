-- A mean divides whole hundredths, so that a tie is exact in a double and rounds away from zero.
-- uses: hours=kept_hours
SELECT municipality, province, municipality_type, weather_date,
       round(sum(temperature_c) * 100 / count(temperature_c))::BIGINT / 100 AS avg_temp_c,
       max(temperature_c)::DOUBLE AS max_temp_c, min(temperature_c)::DOUBLE AS min_temp_c,
       sum(precipitation_mm)::DOUBLE AS total_precipitation_mm,
       count(*) FILTER (precipitation_mm > 0) AS rainy_hours,
       round(sum(humidity_pct) * 100 / count(humidity_pct))::BIGINT / 100 AS avg_humidity_pct,
       round(sum(windspeed_kmh) * 100 / count(windspeed_kmh))::BIGINT / 100 AS avg_windspeed_kmh,
       max(windspeed_kmh)::DOUBLE AS max_windspeed_kmh,
       round(sum(cloudcover_pct) * 100 / count(cloudcover_pct))::BIGINT / 100 AS avg_cloudcover_pct,
       max(uv_index)::DOUBLE AS max_uv_index, count(*) AS total_readings
FROM hours
GROUP BY ALL
