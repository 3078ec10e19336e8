-- uses: kept_days
SELECT municipality_id, weather_date, temperature_max_c::DOUBLE AS temperature_max_c, n AS baseline_days,
       total / n AS baseline_mean_c, if(flat, 0, deviation) AS baseline_stddev_c,
       CASE WHEN NOT flat THEN (n * temperature_max_c - total) / n / deviation END AS z_score
FROM (
    SELECT *, count(*) OVER w AS n, sum(temperature_max_c) OVER w AS total,
           stddev_samp(temperature_max_c) OVER w AS deviation,
           min(temperature_max_c) OVER w = max(temperature_max_c) OVER w AS flat
    FROM kept_days WHERE temperature_max_c BETWEEN -20 AND 60
    WINDOW w AS (PARTITION BY municipality_id ORDER BY weather_date
                 RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
WHERE n >= 14
