-- uses: relation_sizes
SELECT layer, relation_name, row_count, row_count = 0 AS is_empty,
       (sum(row_count) OVER (PARTITION BY layer))::BIGINT AS layer_total
FROM relation_sizes
