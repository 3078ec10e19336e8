-- The size and date range of every table and view after a load.
-- uses: hours=loaded_hours, days=loaded_days, loaded_fetches
-- uses: daily_summary, province_summary, hottest_municipalities, rainiest_municipalities
-- uses: weekly_trends, city_comparison, relation_names
WITH dates(relation_name, weather_date) AS (
    SELECT 'raw_weather_hourly', first_hour_date FROM loaded_fetches
    UNION ALL SELECT 'raw_weather_daily', first_day FROM loaded_fetches
    UNION ALL SELECT 'dim_municipalities', NULL FROM dim_municipalities
    UNION ALL SELECT 'weather_hourly', weather_date FROM hours
    UNION ALL SELECT 'weather_daily', weather_date FROM days
    UNION ALL SELECT 'daily_summary', weather_date FROM daily_summary
    UNION ALL SELECT 'province_summary', weather_date FROM province_summary
    UNION ALL SELECT 'hottest_municipalities', weather_date FROM hottest_municipalities
    UNION ALL SELECT 'rainiest_municipalities', weather_date FROM rainiest_municipalities
    UNION ALL SELECT 'weekly_trends', weather_date FROM weekly_trends
    UNION ALL SELECT 'city_comparison', weather_date FROM city_comparison
)
SELECT layer, relation_name, count(dates.relation_name) AS row_count,
       min(weather_date) AS first_date, max(weather_date) AS last_date
FROM relation_names LEFT JOIN dates USING (relation_name)
GROUP BY ALL
