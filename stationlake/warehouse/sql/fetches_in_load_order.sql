-- The fetches that bronze keeps, ordered as they were loaded.
-- uses: loaded_fetches
SELECT *, record_id AS arrival FROM loaded_fetches
