-- uses: kept_hours, loaded_hours
SELECT municipality_id, weather_date, count(fetch_id) AS rows_before, count(record_id) AS rows_added,
       count(*) AS rows_after, sum(temperature_c)::DOUBLE AS temperature_sum_c
FROM (
    SELECT * FROM kept_hours
    UNION ALL BY NAME
    SELECT * FROM loaded_hours ANTI JOIN kept_hours USING (municipality_id, recorded_at)
)
GROUP BY ALL
