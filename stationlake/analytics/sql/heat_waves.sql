-- uses: kept_days
WITH plausible AS (SELECT * FROM kept_days WHERE temperature_max_c BETWEEN -20 AND 60),
thresholds AS (
    SELECT municipality_id, list_sort(list(temperature_max_c))[(9 * count(*) + 9) // 10] AS threshold
    FROM plausible GROUP BY municipality_id
),
hot AS (
    SELECT *, weather_date - (row_number() OVER (PARTITION BY municipality_id ORDER BY weather_date))::INTEGER AS run
    FROM plausible JOIN thresholds USING (municipality_id) WHERE temperature_max_c >= threshold
)
SELECT municipality_id, min(weather_date) AS start_date, max(weather_date) AS end_date, count(*) AS day_count,
       threshold::DOUBLE AS threshold_c, max(temperature_max_c)::DOUBLE AS peak_c,
       first(weather_date ORDER BY temperature_max_c DESC, weather_date) AS peak_date
FROM hot GROUP BY municipality_id, threshold, run HAVING count(*) >= 3
