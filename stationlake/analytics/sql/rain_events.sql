-- uses: kept_hours
WITH rainy AS (
    SELECT *, recorded_at > lag(recorded_at) OVER (PARTITION BY municipality_id ORDER BY recorded_at)
                            + INTERVAL 3 HOUR AS after_break
    FROM kept_hours WHERE precipitation_mm > 0
),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY municipality_id ORDER BY recorded_at) AS event FROM rainy
)
SELECT municipality_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS rainy_hours,
       sum(precipitation_mm)::DOUBLE AS total_rain_mm, max(precipitation_mm)::DOUBLE AS peak_mm,
       first(recorded_at ORDER BY precipitation_mm DESC, recorded_at) AS peak_at
FROM numbered GROUP BY municipality_id, event
