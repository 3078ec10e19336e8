-- The silver hours of a load.
-- uses: accepted=accepted_records, offered_days
WITH elements AS (
    SELECT * EXCLUDE (doc, a), generate_subscripts(a[1], 1) AS position,
           unnest(list_zip(a[1], a[2], a[3], a[4], a[5], a[6], a[7], a[8], a[9], true)) AS e
    FROM (
        SELECT *, list_transform(
            ['time', 'temperature_2m', 'precipitation', 'windspeed_10m', 'relativehumidity_2m', 'cloudcover',
             'visibility', 'uv_index', 'surface_pressure'],
            lambda field: json_extract(doc, '$.data.hourly.' || field) ->> '$[*]') AS a
        FROM accepted)
),
firsts AS (
    SELECT record_id, file_name, municipality_id, municipality, province, municipality_type,
           e[1]::TIMESTAMP AS recorded_at, recorded_at::DATE AS weather_date,
           e[2]::DECIMAL(5, 2) AS temperature_c, e[3]::DECIMAL(6, 2) AS precipitation_mm,
           e[4]::DECIMAL(6, 2) AS windspeed_kmh, e[5]::DECIMAL(18, 0)::INTEGER AS humidity_pct,
           e[6]::DECIMAL(18, 0)::INTEGER AS cloudcover_pct, e[7]::DECIMAL(10, 2) AS visibility_m,
           e[8]::DECIMAL(4, 2) AS uv_index, e[9]::DECIMAL(7, 2) AS surface_pressure_hpa
    FROM elements
    QUALIFY row_number() OVER (PARTITION BY municipality_id, recorded_at ORDER BY arrival, position) = 1
),
sun AS (
    SELECT DISTINCT ON (record_id, weather_date) record_id, weather_date, sunrise_at, sunset_at
    FROM offered_days ORDER BY position
)
SELECT firsts.*, precipitation_mm > 0 AS is_rainy,
       CASE WHEN sunrise_at IS NOT NULL AND sunset_at IS NOT NULL
            THEN recorded_at BETWEEN sunrise_at AND sunset_at END AS is_daytime
FROM firsts LEFT JOIN sun USING (record_id, weather_date)
