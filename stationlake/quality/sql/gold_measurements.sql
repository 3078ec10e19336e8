-- Each gold rule as (name, comparator, threshold, observed).
-- uses: daily_summary, province_summary
SELECT 'daily_summary' AS relation_name, [
    ('row_count', '>', 0, count(*)::DOUBLE),
    ('min(avg_temp_c)', '>=', -20, min(avg_temp_c)),
    ('max(avg_temp_c)', '<=', 60, max(avg_temp_c)),
    ('min(total_precipitation_mm)', '>=', 0, min(total_precipitation_mm)),
    ('min(rainy_hours)', '>=', 0, min(rainy_hours)),
    ('max(rainy_hours)', '<=', 24, max(rainy_hours)),
    ('min(total_readings)', '=', 24, min(total_readings)),
    ('max(total_readings)', '=', 24, max(total_readings))
] AS rules FROM daily_summary
UNION ALL
SELECT 'province_summary', [('row_count', '>', 0, count(*)), ('row_count', '>=', 9, count(*))] FROM province_summary
