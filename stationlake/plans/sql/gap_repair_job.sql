-- uses: records=repair_envelopes, missing_days, checked_records, loaded_days, loaded_hours, kept_hours
WITH hour_counts AS (
    SELECT municipality_id, weather_date, count(fetch_id) AS before, count(DISTINCT recorded_at) AS after
    FROM (SELECT * FROM kept_hours UNION ALL BY NAME SELECT * FROM loaded_hours) GROUP BY ALL
)
SELECT municipality_id, weather_date, ordinal,
       CASE WHEN ordinal IS NULL THEN 'unlisted' WHEN landed IS NULL THEN 'fetch_failed'
            WHEN reason IS NOT NULL THEN 'rejected' WHEN position IS NULL THEN 'not_supplied'
            ELSE 'filled' END AS outcome,
       COLUMNS(['temperature_max_c', 'temperature_min_c', 'precipitation_sum_mm'])::DOUBLE,
       coalesce(before, 0) AS hours_before, coalesce(after, 0) AS hours_after
FROM missing_days
LEFT JOIN (SELECT record_id AS ordinal, reason, true AS landed FROM checked_records) USING (ordinal)
LEFT JOIN loaded_days USING (municipality_id, weather_date)
LEFT JOIN hour_counts USING (municipality_id, weather_date)
