-- uses: records=records_of_new_places, places=seed_dimension, landing_load_job
SELECT * FROM landing_load_job
