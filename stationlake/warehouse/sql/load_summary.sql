-- uses: checked_records
SELECT file_name, reason, municipality, province, count(*) AS records
FROM checked_records WHERE reason IS NOT NULL GROUP BY ALL
