-- The landed records of the places that seeding adds to the dimension.
-- uses: landed_objects, seed_dimension
SELECT record_id, file_name, doc
FROM landed_objects JOIN seed_dimension
  ON is_new AND municipality = (doc ->> 'municipality') AND province = (doc ->> 'province')
