-- uses: records=archive_envelopes, relation_sizes
SELECT * FROM relation_sizes
