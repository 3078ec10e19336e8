-- uses: hours=kept_hours, days=kept_days
WITH h AS (
    SELECT municipality_id, municipality, province, municipality_type, weather_date,
           round(sum(temperature_c) * 100 / count(temperature_c))::BIGINT / 100 AS avg_temp_c,
           round(sum(humidity_pct) * 100 / count(humidity_pct))::BIGINT / 100 AS avg_humidity_pct,
           round(sum(windspeed_kmh) * 100 / count(windspeed_kmh))::BIGINT / 100 AS avg_windspeed_kmh,
           round(sum(cloudcover_pct) * 100 / count(cloudcover_pct))::BIGINT / 100 AS avg_cloudcover_pct,
           count(*) FILTER (precipitation_mm > 0) AS rainy_hours, max(uv_index)::DOUBLE AS max_uv_index
    FROM hours GROUP BY ALL
)
SELECT municipality_id, h.municipality, h.province, h.municipality_type, weather_date,
       COLUMNS(['temperature_max_c', 'temperature_min_c'])::DOUBLE,
       (temperature_max_c - temperature_min_c)::DOUBLE AS temperature_range_c, COLUMNS('^avg_'),
       precipitation_sum_mm::DOUBLE AS total_rain_mm, rainy_hours, max_uv_index, sunrise_at, sunset_at,
       round(daylight_duration_s / 36)::BIGINT / 100 AS daylight_duration_h, weathercode, weather_description,
       rank() OVER (PARTITION BY weather_date, h.province ORDER BY temperature_max_c DESC NULLS FIRST)
           AS temp_rank_in_province,
       rank() OVER (PARTITION BY weather_date ORDER BY temperature_max_c DESC NULLS FIRST) AS temp_rank_national
FROM h JOIN days USING (municipality_id, weather_date)
