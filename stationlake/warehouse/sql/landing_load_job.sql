-- uses: checked_records, loaded_fetches, loaded_hours, loaded_days
SELECT file_name, count(*) AS records, count(*) - count(reason) AS loaded, count(reason) AS rejected,
       (SELECT count(*) FROM loaded_fetches WHERE file_name = c.file_name) AS bronze_added,
       (SELECT count(*) FROM loaded_hours WHERE file_name = c.file_name) AS hourly_added,
       (SELECT count(*) FROM loaded_days WHERE file_name = c.file_name) AS daily_added
FROM checked_records c
GROUP BY file_name
