-- The loaded facts with job keys that include the version's start.
-- uses: build_salary_fact, load_job_dim
SELECT fact.* REPLACE (
    md5(concat(job_id, job_title, min_salary, max_salary, effective_start_date)) AS surrogate_job_id
)
FROM build_salary_fact AS fact
JOIN load_job_dim AS job ON job.surrogate_job_id = fact.surrogate_job_id
