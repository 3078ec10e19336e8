-- uses: successful_fetches
WITH needed AS (
    SELECT feed, run_date, ordinal, success.attempt IS NOT NULL AS rescued,
           unnest(range(1, coalesce(success.attempt, 4))) AS attempt
    FROM (SELECT DISTINCT feed, run_date FROM api_responses)
    JOIN location_catalog ON feed <> 'dashboard' OR on_dashboard
    LEFT JOIN successful_fetches success USING (feed, run_date, ordinal)
)
SELECT feed, run_date,
       CASE WHEN timed_out IS NULL THEN 'unrecorded' WHEN timed_out THEN 'timeout'
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_' || http_status ELSE 'bad_body' END AS cause,
       count(DISTINCT (ordinal, attempt)) AS attempts, count(DISTINCT ordinal) AS places,
       count(DISTINCT ordinal) FILTER (needed.rescued) AS rescued
FROM needed LEFT JOIN api_responses USING (feed, run_date, ordinal, attempt)
GROUP BY ALL
