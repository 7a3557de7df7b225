-- uses: tested_copies
SELECT * EXCLUDE (rule1, rule2, rule3, rule4, rule5) FROM tested_copies
WHERE rule1 AND rule2 AND rule3 AND rule4 AND rule5
