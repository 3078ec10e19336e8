-- The records that two daily extracts land.
-- uses: fetched_envelopes
SELECT * FROM fetched_envelopes WHERE feed = 'forecast' AND run_date IN ('2025-04-29', '2025-04-30')
