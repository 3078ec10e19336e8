-- uses: usable_places
SELECT municipality_id, municipality, province, municipality_type, lat::DOUBLE AS lat, lon::DOUBLE AS lon,
       false AS is_new
FROM dim_municipalities
UNION ALL
SELECT (SELECT coalesce(max(municipality_id), 0) FROM dim_municipalities) + row_number() OVER (ORDER BY ordinal),
       municipality, province, municipality_type, stored_lat::DOUBLE, stored_lon::DOUBLE, true
FROM usable_places ANTI JOIN dim_municipalities USING (municipality, province)
