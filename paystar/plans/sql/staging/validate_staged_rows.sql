-- The staged rows that break a rule.
-- uses: staged_keys
SELECT * FROM staged_keys WHERE reason IS NOT NULL
