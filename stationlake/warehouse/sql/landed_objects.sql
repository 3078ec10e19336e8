-- Every landed record, with its envelope as JSON if that is a complete object.
SELECT record_id, file_name, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
FROM (SELECT *, TRY_CAST(envelope AS JSON) AS parsed FROM landing_records)
