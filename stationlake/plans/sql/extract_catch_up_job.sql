-- uses: records=caught_up_envelopes, checked_records, loaded_hours, loaded_days
SELECT ordinal, coalesce(attempt, 5) AS attempts, landed_in, responded_at AS fetched_at,
       if(landed_in IS NULL, 'skipped', coalesce(reason, 'loaded')) AS outcome,
       coalesce(hours, 0) AS hourly_added, coalesce(days, 0) AS daily_added,
       CASE WHEN coalesce(hours, days) > 0
            THEN if(landed_in = 1, TIMESTAMP '2025-04-30 07:00:00', TIMESTAMP '2025-04-30 12:00:00') END AS loaded_at
FROM location_catalog
LEFT JOIN records USING (ordinal)
LEFT JOIN (SELECT record_id, reason FROM checked_records) USING (record_id)
LEFT JOIN (SELECT record_id, count(*) AS hours FROM loaded_hours GROUP BY ALL) USING (record_id)
LEFT JOIN (SELECT record_id, count(*) AS days FROM loaded_days GROUP BY ALL) USING (record_id)
