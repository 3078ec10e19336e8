-- uses: days=kept_days
SELECT municipality_id, municipality, province, municipality_type, weather_date,
       COLUMNS(['temperature_max_c', 'temperature_min_c', 'precipitation_sum_mm'])::DOUBLE,
       round(sum(temperature_max_c) OVER w * 100 / count(temperature_max_c) OVER w)::BIGINT / 100
           AS rolling_7d_avg_max_temp_c,
       round(sum(temperature_min_c) OVER w * 100 / count(temperature_min_c) OVER w)::BIGINT / 100
           AS rolling_7d_avg_min_temp_c,
       (sum(precipitation_sum_mm) OVER w)::DOUBLE AS rolling_7d_total_rain_mm,
       count(*) FILTER (precipitation_sum_mm > 0) OVER w AS rolling_7d_rainy_days,
       count(*) OVER w AS days_in_window
FROM days
WINDOW w AS (PARTITION BY municipality_id ORDER BY weather_date ROWS 6 PRECEDING)
