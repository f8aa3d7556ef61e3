-- The job dimension after its accepted batches.
-- uses: load_job_dim, validate_staged_batches
WITH opened AS (
    SELECT * EXCLUDE (effective_end_date, is_current) FROM load_job_dim
    UNION ALL
    SELECT
        md5(concat(job_id, job_title, min_salary, max_salary)),
        * EXCLUDE (batch_at),
        CASE
            WHEN regexp_matches(job_title, 'president|manager', 'i') THEN 'Management'
            WHEN regexp_matches(job_title, 'programmer|accountant|representative', 'i')
                THEN 'Technical/Professional'
            WHEN regexp_matches(job_title, 'assistant|clerk', 'i') THEN 'Clerical/Support'
            ELSE 'Other'
        END AS job_category,
        batch_at
    FROM staging_jobs
    WHERE batch_at IN (
        SELECT batch_at FROM validate_staged_batches WHERE dimension = 'job' AND accepted
    )
)
SELECT
    *,
    lead(effective_start_date) OVER history AS effective_end_date,
    lead(effective_start_date) OVER history IS NULL AS is_current
FROM opened
WINDOW history AS (PARTITION BY job_id ORDER BY effective_start_date)
