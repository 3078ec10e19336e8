-- uses: kept_days, nearest_municipalities
WITH RECURSIVE wet AS (
    SELECT weather_date, municipality_id, d.province, precipitation_sum_mm
    FROM kept_days JOIN dim_municipalities d USING (municipality_id) WHERE precipitation_sum_mm >= 10
),
links(a, b) AS (
    SELECT municipality_id, neighbour_id FROM nearest_municipalities
    UNION SELECT neighbour_id, municipality_id FROM nearest_municipalities
),
reached(weather_date, origin, municipality_id) AS (
    SELECT weather_date, municipality_id, municipality_id FROM wet
    UNION
    SELECT r.weather_date, r.origin, links.b
    FROM reached r JOIN links ON links.a = r.municipality_id
    JOIN wet ON wet.weather_date = r.weather_date AND wet.municipality_id = links.b
    WHERE links.b > r.origin
),
regions AS (SELECT weather_date, municipality_id, min(origin) AS region_id FROM reached GROUP BY ALL)
SELECT weather_date, region_id, count(*) AS places, count(DISTINCT province) AS provinces,
       sum(precipitation_sum_mm)::DOUBLE AS total_rain_mm, max(precipitation_sum_mm)::DOUBLE AS peak_rain_mm
FROM wet JOIN regions USING (weather_date, municipality_id)
GROUP BY ALL
