-- The refused employee rows, raw, with their reason.
-- uses: judged_employees
SELECT * EXCLUDE (cleaned) FROM judged_employees WHERE reason IS NOT NULL
