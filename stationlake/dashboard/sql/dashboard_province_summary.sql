-- uses: latest_weather
SELECT province, first(date ORDER BY ordinal) AS date, count(*) AS municipality_count,
       printf('%.2f', sum(avg_temp ORDER BY ordinal) / count(avg_temp))::DOUBLE AS avg_temp_c,
       max(temp_max) AS max_temp_c, min(temp_min) AS min_temp_c,
       printf('%.2f', sum(precipitation ORDER BY ordinal))::DOUBLE AS total_precipitation,
       printf('%.1f', sum(windspeed_max ORDER BY ordinal) / count(windspeed_max))::DOUBLE AS avg_windspeed,
       count(*) FILTER (is_rainy) AS rainy_municipalities
FROM latest_weather
GROUP BY province
