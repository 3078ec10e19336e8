WITH versions AS (
    SELECT * FROM (
        SELECT *, 'first' AS version FROM daily_readings WHERE loaded_at < '2025-04-21'
        UNION ALL SELECT *, 'refreshed' FROM daily_readings
    )
    QUALIFY row_number() OVER (PARTITION BY version, municipality_id, weather_date ORDER BY fetch_id) = 1
),
trends AS (
    SELECT version, municipality_id, weather_date, {
        rolling_7d_avg_max_temp_c:
            round(sum(temperature_max_c) OVER w * 100 / count(temperature_max_c) OVER w)::BIGINT / 100,
        rolling_7d_avg_min_temp_c:
            round(sum(temperature_min_c) OVER w * 100 / count(temperature_min_c) OVER w)::BIGINT / 100,
        rolling_7d_total_rain_mm: (sum(precipitation_sum_mm) OVER w)::DOUBLE,
        rolling_7d_rainy_days: count(*) FILTER (precipitation_sum_mm > 0) OVER w,
        days_in_window: count(*) OVER w
    } AS trend
    FROM versions
    WINDOW w AS (PARTITION BY version, municipality_id ORDER BY weather_date ROWS 6 PRECEDING)
)
SELECT municipality_id, weather_date, unnest(refreshed.trend),
       CASE WHEN earlier.version IS NULL THEN 'inserted'
            WHEN earlier.trend IS DISTINCT FROM refreshed.trend THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT * FROM trends WHERE version = 'refreshed') refreshed
LEFT JOIN (SELECT * FROM trends WHERE version = 'first') earlier USING (municipality_id, weather_date)
