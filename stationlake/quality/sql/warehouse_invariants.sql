-- uses: hours=kept_hours, days=kept_days, daily_summary, province_summary
WITH counted AS (
    SELECT count(*) - count(municipality) AS null_municipality, count(*) - count(temperature_c) AS null_temperature,
           count(*) FILTER (temperature_c NOT BETWEEN -20 AND 60) AS temperature_range,
           count(*) FILTER (precipitation_mm < 0) AS negative_precipitation,
           (SELECT count(*) FROM days WHERE temperature_max_c < temperature_min_c) AS max_below_min,
           (SELECT count(*) FROM daily_summary WHERE rainy_hours NOT BETWEEN 0 AND 24) AS rainy_hours_range,
           count(DISTINCT province) AS silver_provinces,
           (SELECT count(DISTINCT province) FROM province_summary) AS gold_provinces
    FROM hours
)
SELECT invariant, observed, if(invariant LIKE '%provinces', 9, 0)::BIGINT AS expected, observed = expected AS passed
FROM counted UNPIVOT (observed FOR invariant IN (COLUMNS(*)))
