-- uses: landed_objects, payload_fields
WITH blocks AS (
    SELECT file_name, block, doc -> 'data' -> block AS body, count(*) OVER (PARTITION BY file_name, block) AS all_blocks
    FROM landed_objects, (VALUES ('hourly'), ('daily')) names(block)
    WHERE json_type(body) = 'OBJECT'
),
fields AS (
    SELECT file_name, block, all_blocks, entry.key AS field_name, entry.value AS content,
           CASE WHEN entry.type = 'ARRAY' THEN json_array_length(entry.value) END AS size,
           CASE WHEN json_type(body, 'time') = 'ARRAY' THEN json_array_length(body, 'time') END AS times
    FROM blocks, json_each(body) entry
)
SELECT file_name, block, field_name, (block, field_name) IN (SELECT (block, field) FROM payload_fields) AS is_expected,
       count(*) AS present_in, any_value(all_blocks) - count(*) AS absent_from, count(*) - count(size) AS not_array,
       count(*) FILTER (size <> times) AS length_mismatch,
       coalesce(sum(size - list_count(content ->> '$[*]')), 0)::BIGINT AS null_elements
FROM fields GROUP BY file_name, block, field_name
