SELECT municipality_id, municipality, province, recorded_at, fetch_id, temperature_c::DOUBLE AS temperature_c,
       humidity_pct, windspeed_kmh::DOUBLE AS windspeed_kmh, precipitation_mm > 0 AS is_rainy,
       count(*) OVER (PARTITION BY municipality_id) AS rows_seen
FROM hourly_readings
QUALIFY row_number() OVER (PARTITION BY municipality_id ORDER BY recorded_at DESC, fetch_id) = 1
