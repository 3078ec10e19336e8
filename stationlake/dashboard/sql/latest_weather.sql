-- uses: successful_fetches, weather_labels
WITH read AS (
    SELECT ordinal, municipality, province, municipality_type AS type, lat, lon,
           payload ->> '$.daily.time[0]' AS date,
           TRY_CAST(payload ->> '$.daily.temperature_2m_max[0]' AS DOUBLE) AS temp_max,
           TRY_CAST(payload ->> '$.daily.temperature_2m_min[0]' AS DOUBLE) AS temp_min,
           TRY_CAST(payload ->> '$.daily.precipitation_sum[0]' AS DOUBLE) AS precipitation,
           TRY_CAST(payload ->> '$.daily.windspeed_10m_max[0]' AS DOUBLE) AS windspeed_max,
           TRY_CAST(payload ->> '$.daily.weathercode[0]' AS INTEGER) AS weathercode,
           payload ->> '$.daily.sunrise[0]' AS sunrise, payload ->> '$.daily.sunset[0]' AS sunset,
           list_transform(['temperature_2m', 'relativehumidity_2m', 'uv_index'], lambda field: list_filter(
               TRY_CAST(json_extract(payload, '$.hourly.' || field) ->> '$[*]' AS DOUBLE[]),
               lambda x: x IS NOT NULL)) AS series,
           list_transform(series, lambda s: list_reduce(s, lambda a, b: a + b, 0::DOUBLE) / nullif(len(s), 0)) AS means
    FROM location_catalog JOIN successful_fetches USING (ordinal)
    WHERE on_dashboard AND feed = 'dashboard' AND run_date = '2025-04-30' AND len(json_keys(payload)) > 0
)
SELECT read.* EXCLUDE (sunrise, sunset, series, means), coalesce(label, 'Unknown') AS weather_desc, sunrise, sunset,
       printf('%.2f', means[1])::DOUBLE AS avg_temp, printf('%.1f', means[2])::DOUBLE AS avg_humidity,
       list_max(series[3]) AS max_uv, precipitation > 0 AS is_rainy
FROM read LEFT JOIN weather_labels USING (weathercode)
