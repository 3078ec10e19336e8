-- The days that known places lack in the last 90 days, with each place's first entry in the list.
-- uses: coverage_gaps
SELECT municipality_id, weather_date, ordinal
FROM (
    SELECT municipality_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS weather_date
    FROM coverage_gaps)
JOIN dim_municipalities USING (municipality_id)
LEFT JOIN (SELECT municipality, province, min(ordinal) AS ordinal FROM location_catalog GROUP BY ALL)
    USING (municipality, province)
WHERE weather_date BETWEEN '2025-01-30' AND '2025-04-30'
