-- The silver days of a load.
-- uses: offered_days, weather_labels
SELECT * EXCLUDE (label), coalesce(label, 'Unknown') AS weather_description
FROM offered_days LEFT JOIN weather_labels USING (weathercode)
QUALIFY row_number() OVER (PARTITION BY municipality_id, weather_date ORDER BY arrival, position) = 1
