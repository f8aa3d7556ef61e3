-- What became of the lines of each delivered file.
-- uses: load_employee_files, passing_lines
WITH kept AS (
    SELECT
        file_name,
        line_no,
        row_number() OVER (PARTITION BY employee_id ORDER BY file_name, line_no) AS copy_no
    FROM passing_lines
    SEMI JOIN load_employee_files USING (employee_id)
)
SELECT
    file_name,
    count(*) AS lines,
    count(*) FILTER (line_no = 1) AS header,
    count(*) FILTER (copy_no = 1) AS loaded,
    count(*) FILTER (copy_no > 1) AS repeated,
    count(*) FILTER (line_no <> 1 AND copy_no IS NULL) AS refused
FROM employee_lines
LEFT JOIN kept USING (file_name, line_no)
GROUP BY ALL
