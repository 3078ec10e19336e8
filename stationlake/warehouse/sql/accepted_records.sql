-- The records that can be stored, in their order of arrival.
-- uses: checked_records
SELECT *, record_id AS arrival FROM checked_records WHERE reason IS NULL
