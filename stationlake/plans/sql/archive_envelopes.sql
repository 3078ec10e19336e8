-- The records that the backfill lands.
-- uses: fetched_envelopes
SELECT * FROM fetched_envelopes WHERE feed = 'archive' AND run_date = '2025-04-30'
