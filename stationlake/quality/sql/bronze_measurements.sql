-- Each bronze rule as (name, comparator, threshold, observed).
-- uses: loaded_fetches
SELECT 'raw_weather_hourly' AS relation_name, [
    ('row_count', '>', 0, count(*)),
    ('missing_count(municipality)', '=', 0, count(*) - count(municipality)),
    ('missing_count(province)', '=', 0, count(*) - count(province)),
    ('missing_count(fetched_at)', '=', 0, count(*) - count(fetched_at)),
    ('missing_count(raw_json)', '=', 0, count(*) - count(doc -> '$.data.hourly')),
    ('missing_count(weather_date)', '=', 0, count(*) - count(first_hour_date))
] AS rules FROM loaded_fetches
UNION ALL
SELECT 'raw_weather_daily', [
    ('row_count', '>', 0, count(*)),
    ('missing_count(municipality)', '=', 0, count(*) - count(municipality)),
    ('missing_count(province)', '=', 0, count(*) - count(province)),
    ('missing_count(raw_json)', '=', 0, count(*) - count(doc -> '$.data.daily')),
    ('missing_count(weather_date)', '=', 0, count(*) - count(first_day))
] FROM loaded_fetches
