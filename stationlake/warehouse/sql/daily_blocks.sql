-- The rows of bronze_daily_load. Spacing and field order in raw_json are free, so compare it parsed.
-- uses: loaded_fetches
SELECT municipality, province, municipality_type, lat::DOUBLE AS lat, lon::DOUBLE AS lon,
       elevation_m::DOUBLE AS elevation_m, fetched_at, first_day AS weather_date,
       doc ->> '$.data.daily' AS raw_json, len(json_keys(raw_json))::INTEGER AS field_count,
       json_array_length(raw_json, 'time')::INTEGER AS time_count
FROM loaded_fetches
