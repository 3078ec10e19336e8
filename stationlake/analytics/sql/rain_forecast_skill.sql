WITH firsts AS (
    SELECT * FROM daily_readings
    QUALIFY row_number() OVER (PARTITION BY municipality_id, weather_date, feed ORDER BY fetch_id) = 1
),
pairs AS (
    SELECT f.province, f.precipitation_sum_mm > 0 AS said, a.precipitation_sum_mm > 0 AS fell
    FROM firsts f JOIN firsts a USING (municipality_id, weather_date)
    WHERE f.feed = 'forecast' AND a.feed = 'archive' AND f.precipitation_sum_mm >= 0 AND a.precipitation_sum_mm >= 0
)
SELECT province, count(*) FILTER (said AND fell) AS hits, count(*) FILTER (fell AND NOT said) AS misses,
       count(*) FILTER (said AND NOT fell) AS false_alarms, count(*) FILTER (NOT said AND NOT fell) AS correct_dry_days,
       hits / nullif(hits + misses, 0) AS detection_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM pairs GROUP BY province
