-- The verdict on every batch. Job batches are replayed in time order against the keys taken so far.
-- uses: load_job_dim, staged_keys
WITH RECURSIVE per_key AS (
    SELECT dimension, batch_at, natural_key, count(*) AS copies, count(reason) AS bad
    FROM staged_keys
    GROUP BY ALL
),
tallies AS (
    SELECT
        dimension,
        batch_at,
        CAST(sum(copies) AS BIGINT) AS row_count,
        CAST(sum(bad) AS BIGINT) AS bad_rows,
        count(natural_key) FILTER (copies > 1) AS repeated_keys
    FROM per_key
    GROUP BY ALL
),
keyed_jobs AS (
    SELECT
        batch_at,
        job_key,
        count(DISTINCT row(job_id, job_title, min_salary, max_salary))
            OVER (PARTITION BY batch_at, job_key) > 1 AND job_key IS NOT NULL AS clashes
    FROM (
        SELECT *, md5(job_id || job_title || min_salary || max_salary) AS job_key FROM staging_jobs
    )
),
job_batches AS (
    SELECT
        row_number() OVER (ORDER BY batch_at) AS batch_no,
        batch_at,
        list(if(clashes, NULL, job_key)) AS offered,
        count(*) FILTER (clashes) AS clashing,
        bool_and(bad_rows + repeated_keys = 0 AND NOT clashes) AS is_sound
    FROM keyed_jobs
    JOIN tallies USING (batch_at)
    WHERE dimension = 'job'
    GROUP BY batch_at
),
replayed AS (
    SELECT
        CAST(0 AS BIGINT) AS batch_no,
        CAST(NULL AS TIMESTAMP) AS batch_at,
        CAST(0 AS BIGINT) AS collisions,
        coalesce(list(surrogate_job_id), []) AS taken
    FROM load_job_dim
    UNION ALL
    SELECT
        batch.batch_no,
        batch.batch_at,
        clashing + len(list_filter(offered, lambda job: list_contains(taken, job))),
        if(is_sound AND NOT list_has_any(taken, offered), taken || offered, taken)
    FROM replayed
    JOIN job_batches AS batch ON batch.batch_no = replayed.batch_no + 1
)
SELECT
    tallies.*,
    coalesce(collisions, 0) AS colliding_rows,
    bad_rows + repeated_keys + coalesce(collisions, 0) = 0 AS accepted
FROM tallies
LEFT JOIN replayed ON dimension = 'job' AND replayed.batch_at = tallies.batch_at
