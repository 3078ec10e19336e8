-- uses: kept_days
SELECT *, place_days / sum(place_days) OVER (PARTITION BY province, month_start) AS day_share
FROM (
    SELECT province, date_trunc('month', weather_date)::DATE AS month_start, weather_description,
           count(*) AS place_days, count(DISTINCT municipality_id) AS places
    FROM kept_days GROUP BY ALL
)
