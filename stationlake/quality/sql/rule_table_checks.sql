-- Rows are read as JSON, so that a rule can pick its columns by name.
WITH datasets(dataset, table_name) AS (
    VALUES ('hourly', 'hourly_readings'), ('daily', 'daily_readings'), ('dimension', 'dim_municipalities')
),
known AS (
    SELECT dataset, list(column_name) AS names,
           list(column_name) FILTER (regexp_matches(data_type, '^(BIGINT|INTEGER|DECIMAL)')) AS numbers
    FROM datasets JOIN information_schema.columns USING (table_name) GROUP BY dataset
),
valid AS (
    SELECT check_rules.* FROM check_rules JOIN known USING (dataset)
    WHERE comparator IN ('=', '<', '<=', '>', '>=') AND NOT isnan(threshold) AND CASE
        WHEN metric = 'row_count' THEN true
        WHEN len(column_names) = 0 OR list_count(column_names) < len(column_names) THEN false
        WHEN metric = 'duplicate_count' THEN list_has_all(names, column_names)
        WHEN len(column_names) > 1 THEN false
        WHEN metric = 'missing_count' THEN list_has_all(names, column_names)
        WHEN metric IN ('min', 'max') THEN list_has_all(numbers, column_names) END
),
documents AS (
    SELECT 'hourly' AS dataset, to_json(t) AS doc FROM hourly_readings t
    UNION ALL SELECT 'daily', to_json(t) FROM daily_readings t
    UNION ALL SELECT 'dimension', to_json(t) FROM dim_municipalities t
),
tallies AS (
    SELECT rule_id, list_transform(if(metric = 'row_count', [], column_names), lambda name: doc ->> name) AS cells,
           count(*) AS n
    FROM valid JOIN documents USING (dataset) GROUP BY 1, 2
),
observations AS (
    SELECT rule_id, true AS is_valid, CASE metric
        WHEN 'row_count' THEN coalesce(sum(n), 0)
        WHEN 'missing_count' THEN coalesce(sum(n) FILTER (cells[1] IS NULL), 0)
        WHEN 'duplicate_count' THEN count(*) FILTER (n > 1)
        WHEN 'min' THEN min(TRY_CAST(cells[1] AS DOUBLE))
        ELSE max(TRY_CAST(cells[1] AS DOUBLE)) END::DOUBLE AS observed
    FROM valid LEFT JOIN tallies USING (rule_id) GROUP BY rule_id, metric
)
SELECT rule_id, observed, CASE
    WHEN is_valid IS NULL THEN 'invalid'
    WHEN (observed = threshold AND comparator LIKE '%=') OR (observed < threshold AND comparator LIKE '<%')
        OR (observed > threshold AND comparator LIKE '>%') THEN 'pass'
    ELSE 'fail' END AS status
FROM check_rules LEFT JOIN observations USING (rule_id)
