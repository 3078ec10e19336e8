-- One row per element of each accepted daily block.
-- uses: accepted=accepted_records
SELECT record_id, arrival, file_name, municipality_id, municipality, province, municipality_type, elevation_m, position,
       e[1]::TIMESTAMP::DATE AS weather_date,
       e[2]::DECIMAL(5, 2) AS temperature_max_c, e[3]::DECIMAL(5, 2) AS temperature_min_c,
       e[4]::DECIMAL(7, 2) AS precipitation_sum_mm, e[5]::DECIMAL(6, 2) AS windspeed_max_kmh,
       e[6]::TIMESTAMP AS sunrise_at, e[7]::TIMESTAMP AS sunset_at,
       e[8]::DECIMAL(10, 2) AS daylight_duration_s, e[9]::DECIMAL(18, 0)::INTEGER AS weathercode
FROM (
    SELECT * EXCLUDE (doc, a), generate_subscripts(a[1], 1) AS position,
           unnest(list_zip(a[1], a[2], a[3], a[4], a[5], a[6], a[7], a[8], a[9], true)) AS e
    FROM (
        SELECT *, list_transform(
            ['time', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum', 'windspeed_10m_max',
             'sunrise', 'sunset', 'daylight_duration', 'weathercode'],
            lambda field: json_extract(doc, '$.data.daily.' || field) ->> '$[*]') AS a
        FROM accepted))
