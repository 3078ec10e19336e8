-- uses: kept_hours, kept_days
SELECT municipality_id, weather_date,
       CASE WHEN sunrise_at IS NULL OR sunset_at IS NULL THEN 'unknown'
            WHEN recorded_at BETWEEN sunrise_at AND sunset_at THEN 'day' ELSE 'night' END AS day_period,
       count(*) AS hour_count, round(sum(temperature_c) * 100 / count(temperature_c))::BIGINT / 100 AS avg_temp_c,
       round(sum(humidity_pct) * 100 / count(humidity_pct))::BIGINT / 100 AS avg_humidity_pct,
       sum(precipitation_mm)::DOUBLE AS rain_mm
FROM kept_hours LEFT JOIN kept_days USING (municipality_id, weather_date)
GROUP BY ALL
