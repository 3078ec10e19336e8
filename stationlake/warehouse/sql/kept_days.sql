-- The first-loaded reading of each place and date, with its label.
-- uses: weather_labels
SELECT * EXCLUDE (label), coalesce(label, 'Unknown') AS weather_description
FROM daily_readings LEFT JOIN weather_labels USING (weathercode)
QUALIFY row_number() OVER (PARTITION BY municipality_id, weather_date ORDER BY fetch_id) = 1
