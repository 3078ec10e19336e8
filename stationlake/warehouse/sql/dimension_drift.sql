-- uses: usable_places
SELECT municipality_id, municipality, province, d.municipality_type, listed.municipality_type AS listed_type,
       CASE WHEN listed_type IS NOT NULL THEN round(2 * 6371000 * asin(sqrt(least(1, abs(
           sin(radians(stored_lat - lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(stored_lat)) * sin(radians(stored_lon - lon) / 2) ** 2
       )))))::BIGINT END AS moved_m
FROM dim_municipalities d LEFT JOIN usable_places listed USING (municipality, province)
WHERE listed_type IS DISTINCT FROM d.municipality_type OR moved_m > 0
