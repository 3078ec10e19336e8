-- uses: successful_fetches
WITH listed AS (SELECT *, (row_number() OVER (ORDER BY ordinal))::INTEGER AS list_position FROM location_catalog),
trials(feed, run_date, size) AS (VALUES ('forecast', DATE '2025-04-30', 10), ('archive', DATE '2025-04-30', 3))
SELECT feed, list_position, ordinal, municipality, province, attempt IS NOT NULL AS landed, responded_at AS fetched_at
FROM trials JOIN listed ON list_position <= size LEFT JOIN successful_fetches USING (feed, run_date, ordinal)
