-- uses: measured=gold_measurements, rule_results
SELECT * FROM rule_results
