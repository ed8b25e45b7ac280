"""Organisation jobs. Jobs that write take an ``output`` location, by default a new folder.

Query jobs read the tables that ``org_tables_load`` has written to ``dataset``.
If no dataset is given, they parse the uploads directly.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caremill.plans.organisation import hires, loading, publish, staffing
from caremill.scratch import materialize
from caremill.session import run_in_parallel
from caremill.sources.catalog import Dataset
from caremill.sources.csv_files import detect_columns
from caremill.sources.store import TableStore
from caremill.sources.uploads import is_csv, read_uploads


def _load_tables(
    spark: SparkSession, data_dir: str, dataset: str | None, *names: str
) -> list[DataFrame]:
    if dataset:
        return list(map(TableStore(spark, dataset).read, names))
    uploads = read_uploads(spark, data_dir)
    return [loading.get_accepted_rows(uploads, name) for name in names]


def _load_materialized_tables(
    spark: SparkSession, data_dir: str, dataset: str | None, *names: str
) -> list[DataFrame]:
    """Load tables, materializing parsed uploads.

    Use this for joins that count their inputs first and would otherwise parse the uploads twice.
    """
    tables = _load_tables(spark, data_dir, dataset, *names)
    return tables if dataset else run_in_parallel(spark, materialize, tables)


def org_tables_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load new employee, department and project uploads, and return the per-file load report."""
    with Dataset(spark, output).transaction() as txn:
        loading.load_tables(txn, read_uploads(spark, data_dir, inbox))
    return txn.read(loading.LOAD_REPORT).drop("file_name", "reason")


def org_reports_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
    load: bool = True,
) -> DataFrame:
    """Load new uploads and publish all ten reports from the loaded tables in one transaction.

    If ``load`` is false, the reports are rebuilt from the existing tables and need no uploads.
    """
    dataset = Dataset(spark, output)
    with dataset.transaction() as txn:
        if load:
            loading.load_tables(txn, read_uploads(spark, data_dir, inbox))
        report_names = publish.publish_reports(txn)
    return dataset.row_counts([*loading.TABLE_SCHEMAS, *report_names])


def employee_staging_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_path: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stage employee CSV files using schema inference. Defaults to the accepted uploads."""
    csv_path = csv_path or loading.export_employee_uploads(
        read_uploads(spark, data_dir, inbox)
    )
    return loading.load_staging(Dataset(spark, output), csv_path)


def upload_schema_detect(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Infer the schema of each uploaded CSV file to help detect schema drift."""
    return detect_columns(read_uploads(spark, data_dir, inbox).where(is_csv()))


def employee_latest_record(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Deduplicate staged rows to the latest per employee and append them to the final table."""
    (staging,) = _load_tables(spark, data_dir, dataset, "employees")
    return hires.append_latest_records(Dataset(spark, output), staging)


def employee_nth_record(
    spark: SparkSession, data_dir: str, n: int = 2, dataset: str | None = None
) -> DataFrame:
    """Return each employee's n-th latest record, where 1 is the most recent."""
    return hires.nth_record(*_load_tables(spark, data_dir, dataset, "employees"), n)


def latest_hire_per_dept(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Append each department's most recent hire to the latest hires table."""
    tables = _load_tables(spark, data_dir, dataset, "employees", "departments")
    return hires.append_latest_hires(Dataset(spark, output), *tables)


def users_table_insert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_id: int = 1,
    first_name: str = "Orrelin",
    dataset: str | None = None,
) -> DataFrame:
    """Populate the users table with a seed user and one row per employee record."""
    (employees,) = _load_tables(spark, data_dir, dataset, "employees")
    return hires.append_users(
        Dataset(spark, output), employees, [(first_id, first_name)]
    )


def departments_filter(
    spark: SparkSession,
    data_dir: str,
    location: str = publish.LOCATION,
    except_name: str = publish.EXCEPT_NAME,
    dataset: str | None = None,
) -> DataFrame:
    """List the departments at a location, excluding those with a given name."""
    tables = _load_tables(spark, data_dir, dataset, "departments")
    return staffing.departments_at(*tables, location, except_name)


def recent_hires_page(
    spark: SparkSession,
    data_dir: str,
    after: date = publish.HIRED_AFTER,
    size: int = publish.PAGE_SIZE,
    offset: int = publish.PAGE_OFFSET,
    dataset: str | None = None,
) -> DataFrame:
    """Return one page of recent hires using offset pagination."""
    tables = _load_tables(spark, data_dir, dataset, "employees")
    return staffing.recent_hires(*tables, after, size, offset)


def employees_by_location(
    spark: SparkSession,
    data_dir: str,
    pattern: str = publish.LOCATION_PATTERN,
    dataset: str | None = None,
) -> DataFrame:
    """List employees and their departments for the locations that match a pattern."""
    tables = _load_materialized_tables(
        spark, data_dir, dataset, "employees", "departments"
    )
    return staffing.employees_located(*tables, pattern)


def employee_project_pairs(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Pair each employee with every project in their department."""
    return staffing.employee_projects(
        *_load_materialized_tables(spark, data_dir, dataset, *loading.TABLE_SCHEMAS)
    )


def department_projects(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """List each department's projects, including departments that have none."""
    tables = _load_materialized_tables(
        spark, data_dir, dataset, "departments", "projects"
    )
    return staffing.projects_by_department(*tables)


def department_headcount(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Count employee records per department."""
    return staffing.headcounts(*_load_tables(spark, data_dir, dataset, "employees"))


def multi_project_departments(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """List the departments with more than one project."""
    return staffing.with_several_projects(
        *_load_tables(spark, data_dir, dataset, "projects")
    )


def high_budget_employees(
    spark: SparkSession,
    data_dir: str,
    budget: int = publish.BUDGET,
    dataset: str | None = None,
) -> DataFrame:
    """List employees whose department budget exceeds a threshold."""
    tables = _load_tables(spark, data_dir, dataset, "employees", "departments")
    return staffing.well_funded_employees(*tables, budget)


def location_budget_summary(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Summarize headcount and department budgets per location, counting budgets once per employee."""
    tables = _load_tables(spark, data_dir, dataset, "employees", "departments")
    return staffing.budgets_by_location(*tables)


def department_staffing(
    spark: SparkSession,
    data_dir: str,
    location: str = publish.LOCATION,
    dataset: str | None = None,
) -> DataFrame:
    """Report the budget, employee count and project count of each department at a location."""
    return staffing.staffing_at(
        *_load_tables(spark, data_dir, dataset, *loading.TABLE_SCHEMAS), location
    )


def department_salary_trends(
    spark: SparkSession,
    data_dir: str,
    dept_name: str = "Engineer",
    dataset: str | None = None,
) -> DataFrame:
    """Report hire counts and average starting salary per year for a department name."""
    tables = _load_tables(spark, data_dir, dataset, "employees", "departments")
    return staffing.query_salary_trend(*tables, dept_name)
