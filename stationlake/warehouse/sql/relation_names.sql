-- The tables and views of each layer.
SELECT 'bronze' AS layer, unnest(['raw_weather_hourly', 'raw_weather_daily']) AS relation_name
UNION ALL SELECT 'silver', unnest(['dim_municipalities', 'weather_hourly', 'weather_daily'])
UNION ALL SELECT 'gold', unnest(['daily_summary', 'province_summary', 'hottest_municipalities',
                                 'rainiest_municipalities', 'weekly_trends', 'city_comparison'])
