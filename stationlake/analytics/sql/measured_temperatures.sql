-- The values whose quantiles approx_temperature_percentiles estimates.
-- uses: kept_hours
SELECT province, weather_date, list(temperature_c::DOUBLE) AS measured
FROM kept_hours WHERE temperature_c IS NOT NULL GROUP BY ALL
