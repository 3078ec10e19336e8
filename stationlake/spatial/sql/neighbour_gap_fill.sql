-- Each step of the recursion carries all cells, and it ends after a step that filled none.
-- uses: kept_days, nearest_municipalities
WITH RECURSIVE cells(step, municipality_id, weather_date, hundredths, fill_round, neighbours_used) AS (
    SELECT 0, municipality_id, weather_date,
           CASE WHEN temperature_max_c BETWEEN -20 AND 60 THEN (temperature_max_c * 100)::BIGINT END AS known,
           CASE WHEN known IS NOT NULL THEN 0 END, 0::BIGINT
    FROM (SELECT municipality_id, weather_date FROM dim_municipalities, (SELECT DISTINCT weather_date FROM kept_days))
    LEFT JOIN kept_days USING (municipality_id, weather_date)
    UNION ALL
    SELECT c.step + 1, c.municipality_id, c.weather_date,
           coalesce(c.hundredths, round(sum(o.hundredths) / count(o.hundredths))::BIGINT),
           coalesce(c.fill_round, CASE WHEN count(o.hundredths) > 0 THEN c.step + 1 END),
           c.neighbours_used + count(o.hundredths)
    FROM cells c
    LEFT JOIN nearest_municipalities near ON near.municipality_id = if(c.hundredths IS NULL, c.municipality_id, NULL)
    LEFT JOIN cells o ON o.municipality_id = near.neighbour_id AND o.weather_date = c.weather_date
    WHERE EXISTS (SELECT 1 FROM cells WHERE fill_round = step)
    GROUP BY c.step, c.municipality_id, c.weather_date, c.hundredths, c.fill_round, c.neighbours_used
)
SELECT municipality_id, weather_date, hundredths / 100 AS filled_max_c, fill_round, neighbours_used
FROM cells WHERE step = (SELECT max(step) FROM cells) AND fill_round IS DISTINCT FROM 0
