-- Each department's newest hire: within every file if :per_file is true, else over all employees.
-- Employees are ranked before the join, so that only one row per department is named.
WITH ranked AS (
  SELECT *, row_number() OVER newest_first AS place
  FROM {employees}
  WINDOW newest_first AS (
    PARTITION BY dept_id, if(:per_file, file_id, NULL)
    ORDER BY join_date DESC NULLS LAST, file_id DESC, line_number DESC
  )
),
names AS (
  SELECT dept_id, min(dept_name) AS dept_name FROM {departments} GROUP BY dept_id
)
SELECT file_id, emp_id AS id, first_name, last_name, dept_name, join_date, ranked.dept_id,
       CAST(place AS BIGINT) AS latest_hire_dept
FROM ranked
-- The hash gives the join shuffles of its own, which lets Spark split a very common department.
LEFT JOIN names ON names.dept_id = ranked.dept_id AND hash(names.dept_id) = hash(ranked.dept_id)
WHERE place = 1
