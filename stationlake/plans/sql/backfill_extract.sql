-- uses: successful_fetches
SELECT ordinal, municipality, province, municipality_type, lat, lon, responded_at AS fetched_at,
       run_date - 90 AS start_date, run_date AS end_date,
       'weather_historical_' || start_date || '_to_' || end_date AS batch_name,
       CASE WHEN json_type(payload, '$.daily.time') = 'ARRAY'
            THEN json_array_length(payload, '$.daily.time')::INTEGER END AS daily_count,
       CASE WHEN json_type(payload, '$.hourly.time') = 'ARRAY'
            THEN json_array_length(payload, '$.hourly.time')::INTEGER END AS hourly_count
FROM location_catalog JOIN successful_fetches USING (ordinal)
WHERE feed = 'archive' AND run_date = '2025-04-30'
