"""DuckDB reference queries for the organisation jobs with their default parameters."""

from caremill.plans.sql_parts import typed, upload_lines

_FIELD_PATTERN = '("([^"]|"")*"|[^,"]*)'
_SPLIT_FIELDS_SQL = """
[nullif(if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f), '')
 FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
"""


def _lines(folder: str, **columns: str) -> str:
    """Build SQL that parses a folder's data lines into typed columns and flags ``bad`` lines."""
    raw_fields = {
        name: f"fields[{position}]" for position, name in enumerate(columns, 1)
    }
    select_list = ", ".join(
        f"{raw_fields[name] if dtype == 'TEXT' else typed(raw_fields[name], dtype)} AS {name}"
        for name, dtype in columns.items()
    )
    cast_failed = " OR ".join(
        f"({raw_fields[name]} IS NOT NULL AND {name} IS NULL)" for name in columns
    )
    return f"""
    SELECT file_id, line_number, {select_list},
           NOT regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') OR len(fields) <> {len(columns)}
           OR {cast_failed} AS bad
    FROM (SELECT *, {_SPLIT_FIELDS_SQL} AS fields
          FROM ({upload_lines(f"starts_with(file_name, '{folder}/')")}))
    WHERE line_number > 1 AND line <> ''
    """


_EMPLOYEE_LINES = _lines(
    "employees",
    emp_id="BIGINT",
    first_name="TEXT",
    last_name="TEXT",
    dept_id="BIGINT",
    join_date="DATE",
    salary="DOUBLE",
)
_DEPARTMENT_LINES = _lines(
    "departments", dept_id="BIGINT", dept_name="TEXT", location="TEXT", budget="BIGINT"
)
_PROJECT_LINES = _lines(
    "projects", proj_id="BIGINT", proj_name="TEXT", dept_id="BIGINT"
)
_ACCEPTED_FILES_FILTER = "QUALIFY NOT bool_or(bad) OVER (PARTITION BY file_id)"
_TABLE_CTES = f"""
WITH employees AS (FROM ({_EMPLOYEE_LINES}) {_ACCEPTED_FILES_FILTER}),
     departments AS (FROM ({_DEPARTMENT_LINES}) {_ACCEPTED_FILES_FILTER}),
     projects AS (FROM ({_PROJECT_LINES}) {_ACCEPTED_FILES_FILTER})
"""
_EMPLOYEE_COLUMNS = "emp_id, first_name, last_name, dept_id, join_date, salary"


def _nth_latest_sql(partition_keys: str, n: int = 1) -> str:
    window = f"PARTITION BY {partition_keys} ORDER BY join_date DESC, file_id DESC, line_number DESC"
    return f"FROM employees e QUALIFY row_number() OVER ({window}) = {n}"


_HIRE_COLUMNS = """
emp_id AS id, first_name, last_name,
(SELECT min(dept_name) FROM departments d WHERE d.dept_id = e.dept_id) AS dept_name,
join_date, dept_id, 1::BIGINT AS latest_hire_dept
"""

ORG_TABLES_LOAD = f"""
SELECT file_id, split_part(file_name, '/', 1) AS table_name, count(bad) AS data_lines,
       count(*) FILTER (bad) AS bad_lines, if(bad_lines = 0, data_lines, 0) AS loaded_rows
FROM inbox_files
LEFT JOIN ({_EMPLOYEE_LINES} UNION ALL BY NAME {_DEPARTMENT_LINES}
           UNION ALL BY NAME {_PROJECT_LINES}) USING (file_id)
WHERE regexp_matches(file_name, '^(employees|departments|projects)/')
GROUP BY 1, 2
"""

EMPLOYEE_STAGING_LOAD = f"{_TABLE_CTES} SELECT {_EMPLOYEE_COLUMNS} FROM employees"

UPLOAD_SCHEMA_DETECT = f"""
WITH lines AS (SELECT *, {_SPLIT_FIELDS_SQL} AS fields FROM ({upload_lines("ends_with(file_name, '.csv')")})),
headers AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS name
    FROM lines WHERE line_number = 1 AND line <> ''
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS value
    FROM lines WHERE line_number > 1
)
SELECT file_id, position, coalesce(name, '') AS column_name,
       CASE count(value) WHEN 0 THEN 'string'
                         WHEN count({typed("value", "BIGINT")}) THEN 'bigint'
                         WHEN count({typed("value", "DOUBLE")}) THEN 'double'
                         WHEN count({typed("value", "DATE")}) THEN 'date'
                         ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM headers LEFT JOIN cells USING (file_id, position) GROUP BY 1, 2, 3
"""

EMPLOYEE_LATEST_RECORD = (
    f"{_TABLE_CTES} SELECT {_EMPLOYEE_COLUMNS} {_nth_latest_sql('emp_id')}"
)

EMPLOYEE_NTH_RECORD = (
    f"{_TABLE_CTES} SELECT {_EMPLOYEE_COLUMNS} {_nth_latest_sql('emp_id', 2)}"
)

LATEST_RECORD_PER_FILE = f"{_TABLE_CTES} SELECT file_id, {_EMPLOYEE_COLUMNS} {_nth_latest_sql('file_id, emp_id')}"

LATEST_HIRE_PER_DEPT = (
    f"{_TABLE_CTES} SELECT {_HIRE_COLUMNS} {_nth_latest_sql('dept_id')}"
)

LATEST_HIRE_PER_FILE = f"{_TABLE_CTES} SELECT file_id, {_HIRE_COLUMNS} {_nth_latest_sql('file_id, dept_id')}"

USERS_TABLE_INSERT = f"""
{_TABLE_CTES} SELECT emp_id AS id, first_name AS name FROM employees UNION ALL SELECT 1, 'Orrelin'
"""

DEPARTMENTS_FILTER = f"""
{_TABLE_CTES} SELECT dept_id, dept_name, location, budget FROM departments
WHERE location = 'India' AND dept_name != 'DevOps'
"""

RECENT_HIRES_PAGE = f"""
{_TABLE_CTES}
SELECT row_number() OVER (ORDER BY join_date DESC, emp_id, first_name, last_name, dept_id, salary)
           AS position, {_EMPLOYEE_COLUMNS}
FROM employees WHERE join_date > DATE '2021-03-15' QUALIFY position IN (3, 4)
"""

EMPLOYEES_BY_LOCATION = f"""
{_TABLE_CTES} SELECT first_name, last_name, dept_name, location
FROM employees JOIN departments USING (dept_id) WHERE contains(location, 'Ind')
"""

EMPLOYEE_PROJECT_PAIRS = f"""
{_TABLE_CTES} SELECT emp_id, first_name, last_name, proj_name, dept_name
FROM employees JOIN departments USING (dept_id) JOIN projects USING (dept_id)
"""

DEPARTMENT_PROJECTS = f"""
{_TABLE_CTES} SELECT dept_name, proj_name, proj_id FROM departments LEFT JOIN projects USING (dept_id)
"""

DEPARTMENT_HEADCOUNT = f"""
{_TABLE_CTES} SELECT dept_id, count(emp_id) AS emp_cnt FROM employees GROUP BY ALL
"""

MULTI_PROJECT_DEPARTMENTS = f"""
{_TABLE_CTES} SELECT dept_id, count(proj_id) AS proj_cnt FROM projects GROUP BY ALL HAVING proj_cnt > 1
"""

HIGH_BUDGET_EMPLOYEES = f"""
{_TABLE_CTES} SELECT emp_id, first_name, last_name
FROM employees SEMI JOIN (FROM departments WHERE budget > 500000) USING (dept_id)
"""

LOCATION_BUDGET_SUMMARY = f"""
{_TABLE_CTES} SELECT location, sum(budget)::BIGINT AS total_dept_budget,
                 avg(budget) AS average_dept_budget, count(emp_id) AS emp_cnt
FROM employees JOIN departments USING (dept_id) GROUP BY ALL
"""

DEPARTMENT_STAFFING = f"""
{_TABLE_CTES} SELECT dept_name, budget, count(DISTINCT emp_id) AS emp_cnt,
                 count(DISTINCT proj_id) AS proj_cnt
FROM (FROM departments WHERE location = 'India')
LEFT JOIN employees USING (dept_id) LEFT JOIN projects USING (dept_id) GROUP BY ALL
"""

DEPARTMENT_SALARY_TRENDS = f"""
{_TABLE_CTES} SELECT dept_name, year(join_date)::INT AS hire_year, count(*) AS hires,
                 avg(salary) AS average_salary
FROM employees JOIN departments USING (dept_id) WHERE dept_name = 'Engineer' GROUP BY ALL
"""

_PUBLISHED_TABLE_QUERIES = {
    "employees": f"{_TABLE_CTES} FROM employees",
    "departments": f"{_TABLE_CTES} FROM departments",
    "projects": f"{_TABLE_CTES} FROM projects",
    "departments_filter": DEPARTMENTS_FILTER,
    "recent_hires_page": RECENT_HIRES_PAGE,
    "employees_by_location": EMPLOYEES_BY_LOCATION,
    "employee_project_pairs": EMPLOYEE_PROJECT_PAIRS,
    "department_projects": DEPARTMENT_PROJECTS,
    "department_headcount": DEPARTMENT_HEADCOUNT,
    "multi_project_departments": MULTI_PROJECT_DEPARTMENTS,
    "high_budget_employees": HIGH_BUDGET_EMPLOYEES,
    "location_budget_summary": LOCATION_BUDGET_SUMMARY,
    "department_staffing": DEPARTMENT_STAFFING,
}

ORG_REPORTS_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _PUBLISHED_TABLE_QUERIES.items()
)
