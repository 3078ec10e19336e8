-- Each silver rule as (name, comparator, threshold, observed).
-- uses: kept_hours, kept_days
SELECT 'weather_hourly' AS relation_name, [
    ('row_count', '>', 0::BIGINT, count(*)::DOUBLE),
    ('missing_count(municipality)', '=', 0, count(*) - count(municipality)),
    ('missing_count(province)', '=', 0, count(*) - count(province)),
    ('missing_count(recorded_at)', '=', 0, count(*) - count(recorded_at)),
    ('missing_count(weather_date)', '=', 0, count(*) - count(weather_date)),
    ('missing_count(temperature_c)', '=', 0, count(*) - count(temperature_c)),
    ('min(temperature_c)', '>=', -20, min(temperature_c)),
    ('max(temperature_c)', '<=', 60, max(temperature_c)),
    ('min(humidity_pct)', '>=', 0, min(humidity_pct)),
    ('max(humidity_pct)', '<=', 100, max(humidity_pct)),
    ('min(precipitation_mm)', '>=', 0, min(precipitation_mm)),
    ('min(windspeed_kmh)', '>=', 0, min(windspeed_kmh)),
    ('min(uv_index)', '>=', 0, min(uv_index))
] AS rules FROM kept_hours
UNION ALL
SELECT 'weather_daily', [
    ('row_count', '>', 0, count(*)::DOUBLE),
    ('missing_count(municipality)', '=', 0, count(*) - count(municipality)),
    ('missing_count(province)', '=', 0, count(*) - count(province)),
    ('missing_count(weather_date)', '=', 0, count(*) - count(weather_date)),
    ('missing_count(temperature_max_c)', '=', 0, count(*) - count(temperature_max_c)),
    ('missing_count(temperature_min_c)', '=', 0, count(*) - count(temperature_min_c)),
    ('missing_count(weathercode)', '=', 0, count(*) - count(weathercode)),
    ('failed_rows', '=', 0, count(*) FILTER (temperature_max_c < temperature_min_c)),
    ('min(temperature_min_c)', '>=', -20, min(temperature_min_c)),
    ('max(temperature_max_c)', '<=', 60, max(temperature_max_c)),
    ('min(precipitation_sum_mm)', '>=', 0, min(precipitation_sum_mm)),
    ('min(daylight_duration_s)', '>', 0, min(daylight_duration_s))
] FROM kept_days
UNION ALL
SELECT 'dim_municipalities', [
    ('row_count', '=', (SELECT count(*) FROM location_catalog), coalesce(sum(n), 0)::DOUBLE),
    ('duplicate_count', '=', 0, count(*) FILTER (n > 1))
] FROM (SELECT count(*) AS n FROM dim_municipalities GROUP BY municipality, province)
