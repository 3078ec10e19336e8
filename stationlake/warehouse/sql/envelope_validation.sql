-- uses: checked_records
SELECT record_id, file_name, municipality_id, reason IS NULL AS accepted, reason FROM checked_records
