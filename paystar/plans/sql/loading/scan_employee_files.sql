-- The eleven fields of every line after a file's first; all null if the line is malformed.
WITH split AS (
    SELECT
        file_name,
        line_no,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){11}') THEN
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                lambda field:
                    nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '\N')
            )
        END AS fields
    FROM employee_lines
    WHERE line_no <> 1
)
SELECT
    file_name,
    line_no,
    fields[1] AS employee_id,
    fields[2] AS first_name,
    fields[3] AS last_name,
    fields[4] AS email,
    fields[5] AS phone_number,
    fields[6] AS hire_date,
    fields[7] AS job_id,
    fields[8] AS salary,
    fields[9] AS commission_pct,
    fields[10] AS manager_id,
    fields[11] AS department_id,
    fields IS NULL AS malformed
FROM split
