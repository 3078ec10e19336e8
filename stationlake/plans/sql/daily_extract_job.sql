-- uses: successful_fetches
WITH landed AS (SELECT * FROM successful_fetches WHERE feed = 'forecast' AND run_date = '2025-04-30'),
timeouts AS (
    SELECT ordinal, list(attempt) AS timed_out_at FROM api_responses
    WHERE feed = 'forecast' AND run_date = '2025-04-30' AND timed_out GROUP BY ordinal
)
SELECT ordinal, municipality, province, attempt IS NOT NULL AS landed, coalesce(attempt, 3) AS attempts,
       coalesce(list_sum(list_transform(range(1, coalesce(attempt, 4)),
           lambda n: if(list_contains(timed_out_at, n), 2 ** n, 2))), 0)::INTEGER AS wait_seconds,
       responded_at AS fetched_at,
       CASE WHEN json_type(payload, '$.hourly.time') = 'ARRAY'
            THEN json_array_length(payload, '$.hourly.time')::INTEGER END AS hourly_count
FROM location_catalog LEFT JOIN landed USING (ordinal) LEFT JOIN timeouts USING (ordinal)
