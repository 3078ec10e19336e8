-- uses: measured=bronze_measurements, rule_results
SELECT * FROM rule_results
