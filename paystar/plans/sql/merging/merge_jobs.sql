-- Every job version after the merge. The current one has all of the job's facts.
-- uses: job_versions, loaded_star
SELECT history.*, if(is_current, coalesce(facts, 0), 0) AS fact_rows
FROM job_versions AS history
LEFT JOIN (SELECT job_id, count(*) AS facts FROM loaded_star GROUP BY ALL)
    USING (job_id)
