-- uses: kept_hours, kept_days
SELECT municipality_id, weather_date, coalesce(n, 0) AS hour_count,
       (temperature_max_c - high)::DOUBLE AS max_diff_c, (temperature_min_c - low)::DOUBLE AS min_diff_c,
       (precipitation_sum_mm - rain)::DOUBLE AS rain_diff_mm,
       CASE WHEN n IS NULL THEN 'no_hourly'
            WHEN fetch_id IS NULL THEN 'no_daily'
            WHEN n <> 24 OR max_diff_c IS NULL OR min_diff_c IS NULL OR rain_diff_mm IS NULL THEN 'incomplete'
            WHEN max_diff_c <> 0 OR min_diff_c <> 0 OR rain_diff_mm <> 0 THEN 'mismatch'
            ELSE 'match' END AS status
FROM (
    SELECT municipality_id, weather_date, count(*) AS n, max(temperature_c) AS high, min(temperature_c) AS low,
           sum(precipitation_mm) AS rain
    FROM kept_hours GROUP BY ALL
) FULL JOIN kept_days USING (municipality_id, weather_date)
