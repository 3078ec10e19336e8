-- The first accepted record of each place and fetch time: the rows of either bronze table.
-- uses: checked_records
SELECT *, (doc ->> '$.data.hourly.time[0]')::TIMESTAMP::DATE AS first_hour_date,
       (doc ->> '$.data.daily.time[0]')::TIMESTAMP::DATE AS first_day
FROM checked_records
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY municipality, province, fetched_at ORDER BY record_id) = 1
