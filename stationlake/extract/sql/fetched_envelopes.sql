-- The envelope of each successful fetch of a listed place, numbered by run date and list order.
-- uses: successful_fetches
SELECT feed, run_date, ordinal, row_number() OVER (ORDER BY run_date, ordinal) AS record_id, feed AS file_name,
       json_object('municipality', municipality, 'province', province, 'type', municipality_type,
                   'lat', lat, 'lon', lon, 'fetched_at', responded_at, 'data', payload) AS doc
FROM location_catalog JOIN successful_fetches USING (ordinal)
