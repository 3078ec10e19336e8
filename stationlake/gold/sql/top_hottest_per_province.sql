-- uses: kept_days
WITH ranked AS (
    SELECT *, rank() OVER (w ORDER BY temperature_max_c DESC) AS temp_rank,
           round(sum(temperature_max_c) OVER w * 100 / count(*) OVER w)::BIGINT * 0.01 AS mean
    FROM kept_days WHERE temperature_max_c BETWEEN -20 AND 60
    WINDOW w AS (PARTITION BY province, weather_date)
)
SELECT province, weather_date, municipality_id, municipality, temperature_max_c::DOUBLE AS temperature_max_c,
       temp_rank, mean::DOUBLE AS province_avg_max_c, (temperature_max_c - mean)::DOUBLE AS above_province_c
FROM ranked WHERE temp_rank <= 3
