WITH versions AS (
    SELECT *, abs(temperature_max_c - lag(temperature_max_c)
                  OVER (PARTITION BY municipality_id, weather_date ORDER BY fetched_at, fetch_id)) AS step
    FROM (SELECT DISTINCT * FROM daily_readings) WHERE feed = 'forecast' AND temperature_max_c IS NOT NULL
)
SELECT municipality_id, weather_date, count(*) AS version_count,
       first(temperature_max_c ORDER BY fetched_at, fetch_id)::DOUBLE AS first_max_c,
       last(temperature_max_c ORDER BY fetched_at, fetch_id)::DOUBLE AS last_max_c,
       count(*) FILTER (step > 0) AS revisions, max(step)::DOUBLE AS largest_step_c
FROM versions GROUP BY ALL HAVING count(*) >= 2
