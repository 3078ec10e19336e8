WITH counted AS (
    SELECT count(*) FILTER (municipality IS NULL OR province IS NULL OR municipality_type IS NULL
                            OR lat IS NULL OR lon IS NULL) AS required_fields,
           count(*) FILTER (municipality_type NOT IN ('Metropolitan', 'District', 'Local')) AS valid_type,
           count(*) FILTER (isnan(lat) OR lat < -35 OR lat > -22) AS latitude_range,
           count(*) FILTER (isnan(lon) OR lon < 16 OR lon > 33) AS longitude_range,
           (SELECT count(*) FROM (
               SELECT 1 FROM location_catalog WHERE municipality IS NOT NULL AND province IS NOT NULL
               GROUP BY municipality, province HAVING count(*) > 1)) AS unique_place,
           (SELECT count(DISTINCT province) FROM location_catalog ANTI JOIN dim_municipalities USING (province))
               AS unexpected_province,
           (SELECT count(DISTINCT province) FROM dim_municipalities ANTI JOIN location_catalog USING (province))
               AS missing_province,
           abs(count(*) - (SELECT count(*) FROM dim_municipalities)) AS expected_count
    FROM location_catalog
)
SELECT rule, violations, violations = 0 AS passed FROM counted UNPIVOT (violations FOR rule IN (COLUMNS(*)))
