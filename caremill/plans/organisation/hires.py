"""Select the latest employee records and department hires, and append them to output tables."""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from caremill.operators.ranking import nth_per_key
from caremill.plans.organisation.loading import EMPLOYEE_COLUMNS, table_schema_ddl
from caremill.sources.catalog import Dataset, literal_rows
from caremill.sources.stored_sql import run_sql_file

LATEST_HIRE_SQL = files(__package__) / "sql" / "latest_hire_per_dept.sql"

FINAL_EMPLOYEES = "employees_final"
LATEST_HIRES = "latest_hires"
LATEST_HIRE_LAYOUT = {
    "id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "dept_name": "string",
    "join_date": "date",
    "dept_id": "bigint",
    "latest_hire_dept": "bigint",
}


def nth_record(employees: DataFrame, n: int, within: Sequence[str] = ()) -> DataFrame:
    """Return each employee's ``n``-th latest row by join date, ranking later loads first on ties."""
    order_by = [desc_nulls_last("join_date"), desc("file_id"), desc("line_number")]
    nth_rows = nth_per_key(employees, [*within, "emp_id"], order_by, n)
    return nth_rows.select(*within, *EMPLOYEE_COLUMNS)


def latest_hires(
    employees: DataFrame, departments: DataFrame, per_file: bool
) -> DataFrame:
    """Return each department's latest hire, across all ``employees`` or per source file."""
    return run_sql_file(
        employees.sparkSession,
        LATEST_HIRE_SQL,
        {"per_file": per_file},
        employees=employees,
        departments=departments,
    )


def append_latest_records(dataset: Dataset, staging: DataFrame) -> DataFrame:
    """Append each staged employee's latest record to the final table and return that table."""
    with dataset.transaction() as txn:
        txn.create(FINAL_EMPLOYEES, table_schema_ddl("employees"))
        txn.insert(FINAL_EMPLOYEES, nth_record(staging, 1))
    return dataset.read(FINAL_EMPLOYEES)


def append_latest_hires(
    dataset: Dataset, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Append each department's latest hire to ``latest_hires`` and return that table."""
    columns = list(LATEST_HIRE_LAYOUT)
    hires = latest_hires(employees, departments, per_file=False)
    with dataset.transaction() as txn:
        txn.create(LATEST_HIRES, ", ".join(map(" ".join, LATEST_HIRE_LAYOUT.items())))
        txn.insert(LATEST_HIRES, hires.select(columns), columns)
    return dataset.read(LATEST_HIRES)


def append_users(
    dataset: Dataset, employees: DataFrame, seed_users: Sequence[tuple[int, str]]
) -> DataFrame:
    """Append the seed users and one user per employee row to ``users`` and return that table."""
    users = literal_rows(dataset.spark, seed_users).union(
        employees.select("emp_id", "first_name")
    )
    with dataset.transaction() as txn:
        txn.create("users", "id bigint, name string")
        txn.insert("users", users, ["id", "name"])
    return dataset.read("users")
