WITH truths AS (
    SELECT municipality_id, recorded_at, first(temperature_c ORDER BY fetch_id) AS truth
    FROM hourly_readings WHERE feed = 'archive' GROUP BY ALL
),
errors AS (
    SELECT province, (recorded_at::DATE - fetched_at::DATE)::INTEGER AS lead_days, temperature_c - truth AS error
    FROM (SELECT DISTINCT * FROM hourly_readings) JOIN truths USING (municipality_id, recorded_at)
    WHERE feed = 'forecast' AND temperature_c BETWEEN -20 AND 60 AND truth BETWEEN -20 AND 60
)
SELECT province, lead_days, count(*) AS pairs, avg(error) AS bias_c, avg(abs(error)) AS mae_c,
       sqrt(avg(error * error)) AS rmse_c
FROM errors GROUP BY ALL
