-- Hires and their mean salary per department name and year. A department that is listed twice
-- counts its employees twice; both sides are summed up first, so no such pairs are formed.
WITH hires AS (
  SELECT dept_id, year(join_date) AS hire_year, count(*) AS hired,
         sum(salary) AS payroll, count(salary) AS salaries
  FROM {employees}
  GROUP BY ALL
),
listings AS (
  SELECT dept_id, dept_name, count(*) AS copies FROM {departments} GROUP BY ALL
)
SELECT dept_name, hire_year, sum(hired * copies) AS hires,
       try_divide(sum(payroll * copies), sum(salaries * copies)) AS average_salary
FROM hires JOIN listings USING (dept_id)
GROUP BY ALL
