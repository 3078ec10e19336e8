-- uses: offered_days
WITH files AS (
    SELECT DISTINCT file_name, TRY_CAST(file_name[20:29] AS DATE) AS start_date,
           TRY_CAST(file_name[34:43] AS DATE) AS end_date
    FROM landing_records
    WHERE regexp_full_match(file_name, 'weather_historical_\d{4}-\d\d-\d\d_to_\d{4}-\d\d-\d\d\.json')
      AND start_date IS NOT NULL AND end_date IS NOT NULL
),
offered AS (SELECT DISTINCT file_name, municipality_id, weather_date FROM offered_days),
uncovered AS (SELECT * FROM offered ANTI JOIN daily_readings USING (municipality_id, weather_date)),
counted AS (
    SELECT *, (SELECT count(*) FROM offered WHERE file_name = files.file_name) AS place_days,
           (SELECT count(*) FROM uncovered WHERE file_name = files.file_name) AS uncovered_days,
           file_name = max(file_name) OVER () AS is_latest
    FROM files
)
SELECT *, CASE WHEN NOT is_latest THEN 'ignore' WHEN uncovered_days = 0 THEN 'skip' ELSE 'load' END AS decision
FROM counted
