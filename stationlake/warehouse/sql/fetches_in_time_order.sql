-- The fetches that bronze keeps, ordered by when they were made.
-- uses: loaded_fetches
SELECT *, fetched_at AS arrival FROM loaded_fetches
