-- uses: rule_firings
SELECT * EXCLUDE (live) FROM rule_firings WHERE NOT live
