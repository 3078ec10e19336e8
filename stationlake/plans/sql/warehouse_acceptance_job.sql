-- uses: hours=loaded_hours, days=loaded_days, relation_sizes, warehouse_invariants
WITH tests(test, subject, blank, seeded, loaded, expected) AS (
    SELECT DISTINCT 'exists', layer, 0::BIGINT, 1::BIGINT, 1::BIGINT, NULL::BIGINT FROM relation_sizes
    UNION ALL SELECT 'exists', relation_name, 0, 1, 1, NULL FROM relation_sizes WHERE layer <> 'gold'
    UNION ALL SELECT 'has_rows', relation_name, NULL, 0, row_count, NULL FROM relation_sizes
              WHERE regexp_matches(relation_name, 'weather|summary|hottest')
    UNION ALL SELECT 'size', relation_name, NULL, row_count, row_count, (SELECT count(*) FROM location_catalog)
              FROM relation_sizes WHERE relation_name = 'dim_municipalities'
    UNION ALL SELECT 'invariant', invariant, NULL, 0, observed, expected FROM warehouse_invariants
)
SELECT stage, test, subject, observed, coalesce(observed = expected, observed > 0, false) AS passed
FROM tests UNPIVOT INCLUDE NULLS (observed FOR stage IN (blank, seeded, loaded))
