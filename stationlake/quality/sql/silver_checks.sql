-- uses: measured=silver_measurements, rule_results
SELECT * FROM rule_results
