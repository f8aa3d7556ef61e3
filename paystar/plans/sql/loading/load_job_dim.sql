-- The first version of every job that can be loaded.
SELECT
    md5(concat(job_id, job_title, min_salary, max_salary)) AS surrogate_job_id,
    *,
    CASE
        WHEN regexp_matches(job_title, 'president|manager', 'i') THEN 'Management'
        WHEN regexp_matches(job_title, 'programmer|accountant|representative', 'i')
            THEN 'Technical/Professional'
        WHEN regexp_matches(job_title, 'assistant|clerk', 'i') THEN 'Clerical/Support'
        ELSE 'Other'
    END AS job_category,
    TIMESTAMP '2026-01-01 00:00:00' AS effective_start_date,
    CAST(NULL AS TIMESTAMP) AS effective_end_date,
    true AS is_current
FROM (
    SELECT DISTINCT
        job_id,
        job_title,
        TRY_CAST(min_salary AS INT) AS min_salary,
        TRY_CAST(max_salary AS INT) AS max_salary
    FROM jobs
    WHERE length(job_id) <= 10 AND length(job_title) <= 35
        AND regexp_full_match(jobs.min_salary, '-?\d{1,6}')
        AND regexp_full_match(jobs.max_salary, '-?\d{1,6}')
)
QUALIFY count(*) OVER (PARTITION BY job_id) = 1
