-- The days that weather_code_imputation labels.
-- uses: kept_days
SELECT municipality_id, weather_date, CASE WHEN weather_description <> 'Unknown' THEN weathercode END AS known_code
FROM kept_days
WHERE weather_date >= '2025-04-01' OR known_code IS NULL
