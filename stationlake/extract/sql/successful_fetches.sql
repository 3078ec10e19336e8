-- The first successful attempt of each place in each recorded run.
SELECT feed, run_date, ordinal, attempt, responded_at, TRY_CAST(reply AS JSON) AS payload
FROM api_responses
WHERE attempt BETWEEN 1 AND 3 AND NOT timed_out AND http_status = 200 AND json_type(payload) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY feed, run_date, ordinal ORDER BY attempt) = 1
