from datetime import date

import pytest

from caremill.cli import JOBS
from caremill.plans.organisation import jobs, loading, plain_sql
from caremill.plans.students import jobs as students
from caremill.plans.students.class_files import FIELDS
from caremill.sources import lines
from caremill.sources.catalog import Dataset
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    executed_plan,
    make_df,
    run_sql,
    get_reference_sql,
    to_tuples,
    utc,
)

# Synthetic malformed CSV lines, each mapped to its expected rejection reason.
EXPECTED_ERROR_BY_LINE = {
    "1,a,b,2,2024-01-01": "expected 6 fields",
    "1,a,b,2,2024-01-01,3,": "expected 6 fields",
    '1,a"b,c,2,2024-01-01,3': "misplaced quote",
    '1,"a"b,c,2,2024-01-01,3': "misplaced quote",
    "1 ,a,b,2,2024-01-01,3": "emp_id is not a bigint",
    "1,a,b,9223372036854775808,2024-01-01,3": "dept_id is not a bigint",
    "1,a,b,2,2023-02-29,3": "join_date is not a date",
    "1,a,b,2,2024-01-01,NaN": "salary is not a double",
}


def make_employee_uploads(spark, *contents):
    return make_df(
        spark,
        "inbox_files",
        [(i, "employees/a", None, text) for i, text in enumerate(contents)],
    )


def test_malformed_line_rejects_entire_file_with_reason(spark):
    uploads_df = make_employee_uploads(
        spark, *(f"header\n,,,,,\r\n\n{line}" for line in EXPECTED_ERROR_BY_LINE)
    )
    reasons_df = loading.validate_uploads(uploads_df, "employees").select(
        "file_id", "reason"
    )
    assert_rows_equal(
        reasons_df,
        [
            (i, f"line 4: {reason}")
            for i, reason in enumerate(EXPECTED_ERROR_BY_LINE.values())
        ],
    )
    assert loading.get_accepted_rows(uploads_df, "employees").isEmpty()


def test_parses_quoted_fields_without_shuffle(spark):
    uploads_df = make_employee_uploads(
        spark, '"bad header\n"+1","a, ""b"""," c ","",2024-02-29,-0.5'
    )
    accepted_df = loading.get_accepted_rows(uploads_df, "employees")
    assert_rows_equal(
        accepted_df, [(1, 'a, "b"', " c ", None, date(2024, 2, 29), -0.5, 2, 0)]
    )
    assert "Exchange" not in executed_plan(accepted_df)


@pytest.mark.parametrize(
    "name",
    [
        "org_tables_load",
        "employee_nth_record",
        "upload_schema_detect",
        "claims_jsonl_load",
        "students_dropped_lines",
    ],
)
def test_splitting_uploads_into_chunks_preserves_results(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(lines, "PIECE_BYTES", 120)
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, get_reference_sql(name))


def test_org_tables_load_is_idempotent(spark, odd_dir, tmp_path):
    jobs.org_tables_load(spark, odd_dir, tmp_path)
    assert_matches_sql(
        jobs.org_tables_load(spark, odd_dir, tmp_path),
        odd_dir,
        plain_sql.ORG_TABLES_LOAD,
    )
    dataset = Dataset(spark, tmp_path)
    employees_df = dataset.read("employees").select(*loading.EMPLOYEE_COLUMNS)
    assert_rows_equal(employees_df, run_sql(odd_dir, plain_sql.EMPLOYEE_STAGING_LOAD))
    error_flags_df = dataset.read("load_report").selectExpr(
        "bad_lines > 0", "reason IS NOT NULL"
    )
    assert set(to_tuples(error_flags_df)) == {(True, True), (False, False)}


def test_staging_load_infers_schema_and_overwrites_previous_load(
    spark, odd_dir, tmp_path
):
    jobs.employee_staging_load(spark, odd_dir, tmp_path)
    csv_dir = tmp_path / "files"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text("n,amount,day,yes/no,blank\n1,2,2024-01-31,true,\n")
    (csv_dir / "b.csv").write_text('n,amount,day,yes/no,blank\r\n\r\n,2.5,,false,""')
    staging_df = jobs.employee_staging_load(spark, odd_dir, tmp_path, str(csv_dir))
    assert staging_df.columns == ["n", "amount", "day", "yes/no", "blank"]
    assert [dtype for _, dtype in staging_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert_rows_equal(
        staging_df,
        [(1, 2.0, date(2024, 1, 31), "true", None), (None, 2.5, None, "false", None)],
    )


@pytest.mark.parametrize("name", ["Engineer' OR '1' = '1", 'a, "b"'])
def test_department_name_is_safe_from_sql_injection(spark, odd_dir, name):
    sql = plain_sql.DEPARTMENT_SALARY_TRENDS.replace(
        "Engineer", name.replace("'", "''")
    )
    assert_matches_sql(
        jobs.department_salary_trends(spark, odd_dir, name), odd_dir, sql
    )


def make_student_csv_line(**overrides: str) -> str:
    defaults = {
        "sex": "F",
        "age": "17",
        "studytime": "2",
        "failures": "0",
        "passed": "yes",
    }
    return ",".join((defaults | overrides).get(name, "x") for name in FIELDS)


def test_class_file_parsing_is_strict_for_table_and_lenient_for_report(spark, tmp_path):
    csv_dir = tmp_path / "classes"
    csv_dir.mkdir()
    lines_a = [
        make_student_csv_line(age="99"),
        make_student_csv_line(age=" +018", failures="7"),
        make_student_csv_line(age="?"),
        "short,line",
    ]
    lines_b = [
        make_student_csv_line(age="99"),
        make_student_csv_line(passed="no"),
        make_student_csv_line(sex="", passed="\tYES ,more"),
    ]
    (csv_dir / "a.csv").write_text("\n".join(lines_a))
    (csv_dir / "b.csv").write_text(
        "\r\n".join([*lines_b, make_student_csv_line(studytime="2.0")])
    )

    passed_df = students.students_passed_table(spark, tmp_path, csv_path=str(csv_dir))
    assert_rows_equal(passed_df, [(18, "F", 2, "PASS"), (17, "", 2, "PASS")])
    assert_rows_equal(
        students.students_effort_report(spark, tmp_path, csv_path=str(csv_dir)),
        [
            ("Student (F, 18y) | StudyTime: 2 | Effort Score: -15",),
            ("Student (F, ?y) | StudyTime: 2 | Effort Score: 20",),
            ("Student (, 17y) | StudyTime: 2 | Effort Score: 20",),
        ],
    )


def test_reads_only_csv_files_and_skips_only_first_line(spark, tmp_path):
    for name in ("a.txt", "b.csv.tmp", "c.CSV"):
        (tmp_path / name).write_text(f"header\n{make_student_csv_line(age='99')}")
    (tmp_path / "d.csv").write_text(
        f"\r\n{make_student_csv_line(age='15')}\n{make_student_csv_line(age='16')}"
    )
    passed_df = students.students_passed_table(spark, "", csv_path=str(tmp_path))
    assert_rows_equal(passed_df.select("student_age"), [(15,), (16,)])


def test_bare_carriage_return_is_preserved_and_short_header_keeps_all_columns(
    spark, tmp_path
):
    header = ",".join(loading.EMPLOYEE_COLUMNS)
    contents = ["id,name\n3,c,d,2,2024-01-03,7"] * 3 + [
        f"{header}\n1,a\rb,c,2,2024-01-01,3.5"
    ]
    uploads = [
        (i, "employees/a", utc(2026, 1, 1), text) for i, text in enumerate(contents)
    ]
    add_rows(tmp_path, "inbox_files", uploads)
    staging_df = jobs.employee_staging_load(spark, str(tmp_path))
    assert staging_df.dtypes == list(loading.TABLE_SCHEMAS["employees"].items())
    expected = [(3, "c", "d", 2, date(2024, 1, 3), 7.0)] * 3
    assert_rows_equal(
        staging_df, [*expected, (1, "a\rb", "c", 2, date(2024, 1, 1), 3.5)]
    )


def test_query_is_lazy_and_ignores_unconfigured_inbox_directory(spark, tmp_path):
    add_rows(
        tmp_path,
        "inbox_files",
        [(1, "employees/a", utc(2026, 1, 1), "header\n1,,,2,,")],
    )
    (tmp_path / "inbox").mkdir()
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    job_count_before = scheduler.numTotalJobs()
    headcount_df = jobs.department_headcount(spark, str(tmp_path))
    assert scheduler.numTotalJobs() == job_count_before
    assert_rows_equal(headcount_df, [(2, 1)])
