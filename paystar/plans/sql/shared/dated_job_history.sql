-- The job history with its two dates, null where the text is not exactly a real date.
SELECT
    *,
    TRY_CAST(regexp_extract(start_date, '^(\d{4}-\d\d-\d\d)(T|$)', 1) AS DATE) AS first_day,
    TRY_CAST(regexp_extract(end_date, '^(\d{4}-\d\d-\d\d)(T|$)', 1) AS DATE) AS last_day
FROM job_history
