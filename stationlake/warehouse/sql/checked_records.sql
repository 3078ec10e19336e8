-- Every record with its place and the first reason, if any, to reject it.
-- uses: records=landed_objects, places=known_places, payload_fields
WITH arrays AS (
    SELECT record_id, block, field, kind, too_large,
           coalesce(json_extract(doc, '$.data.' || block || '.' || field) ->> '$[*]', []) AS elements,
           max(len(elements)) FILTER (field = 'time') OVER (PARTITION BY record_id, block) AS times
    FROM records, payload_fields
),
flaws AS (
    SELECT record_id,
           bool_or(times = 0 OR len(elements) < times) AS misaligned,
           bool_or(list_bool_or(list_transform(elements[1:times], lambda x: CASE
               WHEN x IS NULL THEN field = 'time'
               WHEN kind = 'time' THEN TRY_CAST(x AS TIMESTAMP) IS NULL
               WHEN kind = 'whole' THEN TRY_CAST(TRY_CAST(x AS DECIMAL(18, 0)) AS INTEGER) IS NULL
               ELSE coalesce(abs(TRY_CAST(x AS DECIMAL(18, 2))) >= too_large, true)
           END))) AS unreadable,
           any_value(elements[1:times]) FILTER (field = 'temperature_2m_max') AS maxima,
           any_value(elements[1:times]) FILTER (field = 'temperature_2m_min') AS minima,
           any_value(elements[1:times]) FILTER (field = 'daylight_duration') AS daylight
    FROM arrays GROUP BY record_id
),
headers AS (
    SELECT record_id, file_name, doc,
           doc ->> 'municipality' AS municipality, doc ->> 'province' AS province,
           doc ->> 'type' AS municipality_type,
           TRY_CAST(doc ->> 'lat' AS DECIMAL(9, 6)) AS lat, TRY_CAST(doc ->> 'lon' AS DECIMAL(9, 6)) AS lon,
           TRY_CAST(doc ->> '$.data.elevation' AS DECIMAL(8, 2)) AS elevation_m,
           TRY_CAST(doc ->> 'fetched_at' AS TIMESTAMP) AS fetched_at
    FROM records
)
SELECT h.*, d.municipality_id,
       CASE
           WHEN doc IS NULL THEN 'bad_json'
           WHEN d.municipality_id IS NULL THEN 'unknown_location'
           WHEN list_count(json_extract_string(doc, ['type', 'lat', 'lon', 'fetched_at'])) < 4 THEN 'missing_field'
           WHEN misaligned THEN 'bad_series'
           WHEN unreadable OR length(h.municipality_type) > 50
               OR h.lat IS NULL OR h.lon IS NULL OR fetched_at IS NULL
               OR (elevation_m IS NULL AND (doc ->> '$.data.elevation') IS NOT NULL)
               OR list_bool_or(list_transform(list_zip(maxima, minima), lambda pair:
                   abs(TRY_CAST(pair[1] AS DECIMAL(9, 2)) - TRY_CAST(pair[2] AS DECIMAL(9, 2))) >= 1000))
               OR list_bool_or(list_transform(daylight, lambda x:
                   abs(TRY_CAST(x AS DECIMAL(18, 2))) >= 999.995 * 3600))
               THEN 'bad_value'
       END AS reason
FROM headers h
JOIN flaws USING (record_id)
LEFT JOIN places d USING (municipality, province)
