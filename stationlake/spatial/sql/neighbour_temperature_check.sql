-- uses: kept_days, nearest_municipalities
SELECT own.municipality_id, own.weather_date, own.temperature_max_c::DOUBLE AS temperature_max_c,
       count(other.temperature_max_c) AS neighbour_count,
       median((other.temperature_max_c * 100)::BIGINT) / 100 AS neighbour_median_c,
       ((own.temperature_max_c * 100)::BIGINT - median((other.temperature_max_c * 100)::BIGINT)) / 100 AS difference_c
FROM kept_days own
JOIN nearest_municipalities near USING (municipality_id)
JOIN kept_days other ON other.municipality_id = near.neighbour_id AND other.weather_date = own.weather_date
GROUP BY own.municipality_id, own.weather_date, own.temperature_max_c
HAVING neighbour_count >= 3 AND abs(difference_c) > 10
