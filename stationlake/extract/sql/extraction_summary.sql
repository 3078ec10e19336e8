-- uses: successful_fetches
WITH runs AS (SELECT DISTINCT feed, run_date FROM api_responses WHERE feed IN ('forecast', 'archive')),
counted AS (
    SELECT feed, run_date,
           CASE grouping(municipality_type, province) WHEN 3 THEN 'all' WHEN 1 THEN 'type' ELSE 'province' END
               AS breakdown,
           coalesce(municipality_type, province) AS group_value, count(ordinal) AS total, count(attempt) AS succeeded
    FROM runs LEFT JOIN location_catalog ON true LEFT JOIN successful_fetches USING (feed, run_date, ordinal)
    GROUP BY feed, run_date, GROUPING SETS ((), (municipality_type), (province))
)
SELECT *, total - succeeded AS failed, printf('%.1f', succeeded / nullif(total, 0) * 100)::DOUBLE AS success_rate
FROM counted WHERE total > 0 OR breakdown = 'all'
