-- uses: landed_objects
WITH named AS (
    SELECT 'catalog' AS origin, municipality, province FROM location_catalog
    UNION ALL SELECT 'landing', doc ->> 'municipality', doc ->> 'province' FROM landed_objects WHERE doc IS NOT NULL
),
numbered AS (
    SELECT 'hourly' AS origin, municipality, province, municipality_id FROM hourly_readings
    UNION ALL SELECT 'daily', municipality, province, municipality_id FROM daily_readings
)
SELECT origin, municipality, province, count(*) AS row_count
FROM (
    SELECT * FROM named ANTI JOIN dim_municipalities USING (municipality, province)
    UNION ALL BY NAME
    SELECT * FROM numbered ANTI JOIN dim_municipalities USING (municipality_id)
)
GROUP BY ALL
