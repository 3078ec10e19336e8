-- uses: kept_days
SELECT date_trunc('month', weather_date)::DATE AS month_start,
       CASE grouping(province, municipality_id) WHEN 0 THEN 'place' WHEN 1 THEN 'province' ELSE 'nation' END
           AS area_level,
       province, municipality_id, count(DISTINCT municipality_id) AS places, count(*) AS place_days,
       round(sum(temperature_max_c) * 100 / count(temperature_max_c))::BIGINT / 100 AS avg_max_c,
       max(temperature_max_c)::DOUBLE AS highest_c,
       round(sum(temperature_min_c) * 100 / count(temperature_min_c))::BIGINT / 100 AS avg_min_c,
       min(temperature_min_c)::DOUBLE AS lowest_c, sum(precipitation_sum_mm)::DOUBLE AS total_rain_mm,
       count(*) FILTER (precipitation_sum_mm > 0) AS rainy_days
FROM kept_days
GROUP BY month_start, ROLLUP (province, municipality_id)
