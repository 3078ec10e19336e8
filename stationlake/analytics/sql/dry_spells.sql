-- uses: kept_days
WITH dry AS (
    SELECT *, weather_date - (row_number() OVER (PARTITION BY municipality_id ORDER BY weather_date))::INTEGER AS run
    FROM kept_days WHERE precipitation_sum_mm = 0
),
spells AS (
    SELECT municipality_id, count(*) AS n, min(weather_date) AS began, max(weather_date) AS ended
    FROM dry GROUP BY municipality_id, run
),
places AS (SELECT municipality_id, max(weather_date) AS last_day FROM kept_days GROUP BY ALL)
SELECT municipality_id, count(n) AS spell_count, coalesce(max(n), 0) AS longest_days,
       first(began ORDER BY n DESC, began) AS longest_start, first(ended ORDER BY n DESC, began) AS longest_end,
       coalesce(max(n) FILTER (ended = last_day), 0) AS current_days
FROM places LEFT JOIN spells USING (municipality_id)
GROUP BY municipality_id
