-- uses: kept_hours
SELECT municipality_id, window_start, window_start + INTERVAL 6 HOUR AS window_end,
       sum(precipitation_mm)::DOUBLE AS rain_mm, count(*) AS rainy_hours, max(precipitation_mm)::DOUBLE AS peak_mm
FROM (
    SELECT *, weather_date + to_hours(hour(recorded_at) // 3 * 3 - unnest([0, 3])) AS window_start
    FROM kept_hours WHERE precipitation_mm > 0
)
GROUP BY municipality_id, window_start HAVING sum(precipitation_mm) >= 20
