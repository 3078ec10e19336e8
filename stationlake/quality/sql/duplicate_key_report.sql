WITH offered AS (
    SELECT 'hourly' AS grain, municipality_id, recorded_at AS moment, fetch_id, temperature_c AS degrees
    FROM hourly_readings
    UNION ALL SELECT 'daily', municipality_id, weather_date, fetch_id, temperature_max_c FROM daily_readings
),
per_key AS (
    SELECT grain, municipality_id, moment, count(*) AS n, count(DISTINCT fetch_id) AS fetches,
           count(DISTINCT coalesce(degrees::VARCHAR, 'none')) AS variants
    FROM offered GROUP BY ALL
)
SELECT grain, municipality_id, sum(n)::BIGINT AS offered_rows, count(*) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, offered_rows - distinct_keys AS discarded_rows,
       offered_rows - sum(fetches)::BIGINT AS copied_rows, count(*) FILTER (variants > 1) AS conflicting_keys
FROM per_key GROUP BY grain, municipality_id
