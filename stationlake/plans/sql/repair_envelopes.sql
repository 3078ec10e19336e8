-- The records that a repair lands.
-- uses: archive_envelopes, missing_days
SELECT ordinal AS record_id, file_name, doc FROM archive_envelopes SEMI JOIN missing_days USING (ordinal)
