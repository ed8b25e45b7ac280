"""DuckDB SQL equivalents of the student jobs."""

from caremill.plans.sql_parts import strip_whitespace_sql, typed, upload_lines

_CLASS_FILE_FILTER = "file_name LIKE 'students/%' AND ends_with(file_name, '.csv')"

_PARSED_STUDENTS_SQL = f"""
SELECT *, {typed(strip_whitespace_sql("f[3]"), "BIGINT")} AS age, {typed(strip_whitespace_sql("f[14]"), "BIGINT")} AS hours,
       {typed(strip_whitespace_sql("f[15]"), "BIGINT")} AS failures, lower({strip_whitespace_sql("f[31]")}) AS passed
FROM (SELECT *, string_split(line, ',') AS f FROM ({upload_lines(_CLASS_FILE_FILTER)}))
WHERE line_number > 1
"""
_WELL_FORMED_FILTER = (
    "len(f) >= 31 AND age IS NOT NULL AND hours IS NOT NULL AND failures IS NOT NULL"
)
_PASSED_STUDENTS_SQL = f"""
age AS student_age, f[2] AS sex, hours AS study_time, 'PASS' AS grade_status
FROM ({_PARSED_STUDENTS_SQL}) WHERE passed = 'yes' AND {_WELL_FORMED_FILTER}
"""

STUDENTS_PASSED_TABLE = f"SELECT {_PASSED_STUDENTS_SQL}"

PASSED_IN_NEWEST_FILE = f"""
SELECT file_id, {_PASSED_STUDENTS_SQL}
AND file_id = (SELECT arg_max(file_id, (arrived_at, file_id)) FROM inbox_files WHERE {_CLASS_FILE_FILTER})
"""

STUDENTS_EFFORT_REPORT = f"""
SELECT concat('Student (', f[2], ', ', coalesce(age::VARCHAR, f[3]), 'y) | StudyTime: ', hours,
              ' | Effort Score: ', 10 * hours::HUGEINT - 5 * failures::HUGEINT) AS line
FROM ({_PARSED_STUDENTS_SQL}) WHERE passed = 'yes' AND hours IS NOT NULL AND failures IS NOT NULL
"""

STUDENTS_DROPPED_LINES = f"""
SELECT file_id, line_number,
       if(len(f) < 31, 'too few fields',
          if(age IS NULL, 'age', if(hours IS NULL, 'studytime', 'failures')) || ' is not an integer'
       ) AS problem, line
FROM ({_PARSED_STUDENTS_SQL}) WHERE line <> '' AND NOT ({_WELL_FORMED_FILTER})
"""

WELL_FORMED_STUDENTS = f"FROM ({_PARSED_STUDENTS_SQL}) WHERE {_WELL_FORMED_FILTER}"
