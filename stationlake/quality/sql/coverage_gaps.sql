WITH calendar AS (
    SELECT unnest(generate_series(min(weather_date), max(weather_date), INTERVAL 1 DAY))::DATE AS weather_date
    FROM daily_readings
),
missing AS (
    SELECT *, weather_date - (row_number() OVER (PARTITION BY municipality_id ORDER BY weather_date))::INTEGER AS run
    FROM (SELECT municipality_id, weather_date FROM dim_municipalities, calendar)
    ANTI JOIN daily_readings USING (municipality_id, weather_date)
)
SELECT municipality_id, min(weather_date) AS start_date, max(weather_date) AS end_date, count(*) AS missing_days
FROM missing GROUP BY municipality_id, run
