-- uses: kept_hours
SELECT province, hour(recorded_at)::INTEGER AS hour_of_day, count(*) AS readings,
       round(sum(temperature_c) * 100 / count(temperature_c))::BIGINT / 100 AS avg_temp_c,
       median((temperature_c * 100)::BIGINT) / 100 AS median_temp_c,
       round(sum(windspeed_kmh) * 100 / count(windspeed_kmh))::BIGINT / 100 AS avg_windspeed_kmh,
       round(sum(uv_index) * 100 / count(uv_index))::BIGINT / 100 AS avg_uv_index,
       count(*) FILTER (precipitation_mm > 0) / nullif(count(precipitation_mm), 0) AS rain_share
FROM kept_hours
GROUP BY ALL
