WITH held AS (
    SELECT municipality_id, max(weather_date) AS latest_date, count(DISTINCT weather_date) AS n
    FROM daily_readings GROUP BY ALL
)
SELECT municipality_id, municipality, province, warehouse_latest_date, latest_date,
       (warehouse_latest_date - latest_date)::INTEGER AS days_behind, coalesce(n, 0) AS days_held
FROM dim_municipalities LEFT JOIN held USING (municipality_id),
     (SELECT max(weather_date) AS warehouse_latest_date FROM daily_readings)
