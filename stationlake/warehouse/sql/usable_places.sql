-- The first entry of each listed place that fits the dimension.
SELECT ordinal, municipality, province, municipality_type,
       TRY_CAST(lat::VARCHAR AS DECIMAL(9, 6)) AS stored_lat, TRY_CAST(lon::VARCHAR AS DECIMAL(9, 6)) AS stored_lon
FROM location_catalog
WHERE length(municipality) <= 100 AND length(province) <= 100 AND length(municipality_type) <= 50
  AND stored_lat IS NOT NULL AND stored_lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY municipality, province ORDER BY ordinal) = 1
