-- The day's records after an extract of three attempts and a catch-up of two, numbered by pass and list order.
SELECT ordinal, attempt, responded_at, if(attempt <= 3, 1, 2) AS landed_in, feed AS file_name,
       row_number() OVER (ORDER BY attempt > 3, ordinal) AS record_id,
       json_object('municipality', municipality, 'province', province, 'type', municipality_type,
                   'lat', lat, 'lon', lon, 'fetched_at', responded_at, 'data', payload) AS doc
FROM location_catalog JOIN (
    SELECT *, TRY_CAST(reply AS JSON) AS payload FROM api_responses
    WHERE feed = 'forecast' AND run_date = '2025-04-30' AND attempt BETWEEN 1 AND 5
      AND NOT timed_out AND http_status = 200 AND json_type(payload) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY ordinal ORDER BY attempt) = 1
) USING (ordinal)
