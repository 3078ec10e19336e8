-- The dimension as it stands.
SELECT * FROM dim_municipalities
