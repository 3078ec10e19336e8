-- uses: kept_hours
WITH spans AS (
    SELECT municipality_id, recorded_at AS t0, (temperature_c * 100)::BIGINT AS c0,
           lead(t0) OVER w AS t1, lead(c0) OVER w AS c1
    FROM kept_hours WHERE temperature_c BETWEEN -20 AND 60
    WINDOW w AS (PARTITION BY municipality_id ORDER BY recorded_at)
),
holes AS (
    SELECT *, date_trunc('hour', t0) + to_hours(step) AS recorded_at
    FROM spans, range(1, 7) steps(step) WHERE t1 <= t0 + INTERVAL 6 HOUR AND recorded_at < t1
)
SELECT municipality_id, recorded_at,
       round((c0 * epoch_us(t1 - recorded_at) + c1 * epoch_us(recorded_at - t0)) / epoch_us(t1 - t0))::BIGINT / 100
           AS temperature_c,
       CASE WHEN fetch_id IS NULL THEN 'absent' WHEN k.temperature_c IS NULL THEN 'null' ELSE 'implausible' END AS cause
FROM holes LEFT JOIN kept_hours k USING (municipality_id, recorded_at)
