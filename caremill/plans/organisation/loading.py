"""Load uploads into typed organisation tables. One invalid line rejects the whole upload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from caremill.operators.joins import union_all
from caremill.scratch import materialize, new_work_folder
from caremill.session import run_in_parallel
from caremill.sources import csv_files
from caremill.sources.catalog import Dataset
from caremill.sources.store import Transaction
from caremill.sources.uploads import (
    explode_accepted_records,
    is_kind,
    filter_unloaded_uploads,
)

# Each table's columns in file order. A table is named after the folder its uploads arrive in.
TABLE_SCHEMAS = {
    "employees": {
        "emp_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "dept_id": "bigint",
        "join_date": "date",
        "salary": "double",
    },
    "departments": {
        "dept_id": "bigint",
        "dept_name": "string",
        "location": "string",
        "budget": "bigint",
    },
    "projects": {"proj_id": "bigint", "proj_name": "string", "dept_id": "bigint"},
}
EMPLOYEE_COLUMNS = tuple(TABLE_SCHEMAS["employees"])
STAGING = "employees_staging"
LOAD_REPORT = "load_report"

_REPORT_SCHEMA = """
    file_id bigint, file_name string, table_name string, data_lines bigint, bad_lines bigint,
    loaded_rows bigint, reason string
"""


def table_schema_ddl(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table].items())


def validate_uploads(uploads: DataFrame, table: str) -> DataFrame:
    """Select the uploads for ``table`` and validate them against its schema."""
    return csv_files.validate_csv(uploads.where(is_kind(table)), TABLE_SCHEMAS[table])


def get_accepted_rows(uploads: DataFrame, table: str) -> DataFrame:
    """Return the rows of the accepted uploads, each with its ``line_number`` and ``file_id``."""
    return explode_accepted_records(validate_uploads(uploads, table))


def load_tables(txn: Transaction, uploads: DataFrame) -> None:
    """Load new uploads into the three tables and record the results in ``load_report``.

    The report lists every upload processed so far, with a ``reason`` for each rejected one.
    """
    txn.create(LOAD_REPORT, _REPORT_SCHEMA)
    existing_report = txn.read(LOAD_REPORT)

    def load_table(table: str) -> DataFrame:
        txn.create(table, f"{table_schema_ddl(table)}, line_number int, file_id bigint")
        validated = materialize(
            validate_uploads(filter_unloaded_uploads(uploads, existing_report), table)
        )
        txn.append(table, explode_accepted_records(validated))
        row_counts = (
            txn.read(table).groupBy("file_id").agg(count("*").alias("loaded_rows"))
        )
        file_results = validated.dropna(subset="data_lines").withColumn(
            "table_name", lit(table)
        )
        report_rows = file_results.join(row_counts, "file_id", "left").fillna(
            {"loaded_rows": 0}
        )
        return report_rows.select(existing_report.columns)

    txn.append(
        LOAD_REPORT,
        union_all(
            run_in_parallel(uploads.sparkSession, load_table, list(TABLE_SCHEMAS))
        ),
    )


def export_employee_uploads(uploads: DataFrame) -> str:
    """Write the accepted employee uploads as CSV files to a work folder and return its path.

    All files are written with the most common header among those that name every column.
    """
    folder = new_work_folder(uploads.sparkSession)
    with_header = uploads.withColumn("header", csv_files.first_line("content"))
    validated = materialize(
        validate_uploads(with_header, "employees").select(
            "file_id", "header", "bad_lines"
        )
    )
    accepted = validated.where("bad_lines = 0")
    header = csv_files.infer_header(accepted, len(EMPLOYEE_COLUMNS)) or EMPLOYEE_COLUMNS
    accepted_uploads = uploads.where(is_kind("employees")).join(
        accepted, "file_id", "left_semi"
    )
    csv_files.export_csv_folder(accepted_uploads, folder, header)
    return folder


def load_staging(dataset: Dataset, csv_path: str) -> DataFrame:
    """Overwrite the staging table with the CSV files at ``csv_path``, inferring the schema."""
    df = csv_files.read_csv_inferred(
        dataset.spark, csv_path, table_schema_ddl("employees")
    )
    return dataset.replace(STAGING, df)
