-- The means that climate_zones clusters.
-- uses: kept_days
SELECT municipality_id, avg(temperature_max_c) AS avg_max_c, avg(temperature_min_c) AS avg_min_c,
       avg(precipitation_sum_mm) AS avg_rain_mm
FROM kept_days
WHERE temperature_min_c BETWEEN -20 AND temperature_max_c AND temperature_max_c <= 60 AND precipitation_sum_mm >= 0
GROUP BY municipality_id HAVING count(*) >= 28
