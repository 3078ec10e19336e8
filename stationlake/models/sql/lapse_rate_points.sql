-- The points that lapse_rate_fit fits its planes to.
-- uses: kept_days
SELECT weather_date, elevation_m / 1000 AS elevation_km, lat::DOUBLE AS lat,
       temperature_max_c::DOUBLE AS temperature_max_c
FROM kept_days JOIN dim_municipalities USING (municipality_id)
WHERE temperature_max_c BETWEEN -20 AND 60 AND elevation_m IS NOT NULL
