-- uses: kept_hours, kept_days
WITH tested AS (
    SELECT 'hourly' AS grain, municipality_id, recorded_at AS reading_time, fetch_id, unnest([
        ('temperature_missing', temperature_c IS NULL, NULL::DOUBLE),
        ('temperature_range', temperature_c NOT BETWEEN -20 AND 60, temperature_c),
        ('humidity_range', humidity_pct NOT BETWEEN 0 AND 100, humidity_pct),
        ('negative_rain', precipitation_mm < 0, precipitation_mm),
        ('negative_wind', windspeed_kmh < 0, windspeed_kmh),
        ('negative_uv', uv_index < 0, uv_index)
    ]) AS test FROM kept_hours
    UNION ALL
    SELECT 'daily', municipality_id, weather_date::TIMESTAMP, fetch_id, unnest([
        ('max_missing', temperature_max_c IS NULL, NULL::DOUBLE),
        ('min_missing', temperature_min_c IS NULL, NULL),
        ('code_missing', weathercode IS NULL, NULL),
        ('max_below_min', temperature_max_c < temperature_min_c, temperature_max_c),
        ('min_too_low', temperature_min_c < -20, temperature_min_c),
        ('max_too_high', temperature_max_c > 60, temperature_max_c),
        ('negative_rain', precipitation_sum_mm < 0, precipitation_sum_mm),
        ('no_daylight', daylight_duration_s <= 0, daylight_duration_s)
    ]) FROM kept_days
)
SELECT grain, municipality_id, reading_time, test[1] AS rule, fetch_id, test[3] AS bad_value FROM tested WHERE test[2]
