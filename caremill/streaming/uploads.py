"""Micro-batch handlers for uploads. A batch's files are processed together, with per-file results."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, max_by, struct

from caremill.plans.organisation import hires, loading
from caremill.plans.students import class_files, results
from caremill.scratch import materialize, materialize_with_sum
from caremill.sources.store import Transaction
from caremill.sources.uploads import explode_accepted_records, filter_rejected_uploads

REJECTED_FILES = "rejected_files"
LOADED_CLASS_FILE = "loaded_class_file"


def _load_employee_files(
    change: Transaction,
    uploads: DataFrame,
    target_table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Record invalid employee files, and transform and append the records of the valid ones.

    Each file overwrites staging, so only the batch's latest accepted file needs to be written there.
    """
    # A micro-batch has its own session, where SQL could not reference the store's other tables.
    validated_df = materialize(
        loading.validate_uploads(uploads, "employees"), change.store.spark
    )
    if target_table in change.store and validated_df.isEmpty():
        return
    change.append(REJECTED_FILES, filter_rejected_uploads(validated_df))
    change.append(target_table, transform(explode_accepted_records(validated_df)))
    arrival_order = struct("arrived_at", "file_id")
    (latest_file_id,) = (
        validated_df.where("bad_lines = 0")
        .agg(max_by("file_id", arrival_order))
        .first()
    )
    if latest_file_id is not None or loading.STAGING not in change.store:
        change.replace(
            loading.STAGING,
            explode_accepted_records(
                validated_df.where(col("file_id") == latest_file_id)
            ),
        )


def append_latest_records(change: Transaction, uploads: DataFrame) -> None:
    """Append the latest record per employee from each employee file."""
    get_latest_records = partial(hires.nth_record, n=1, within=["file_id"])
    _load_employee_files(change, uploads, hires.FINAL_EMPLOYEES, get_latest_records)


def append_latest_hires(
    change: Transaction, uploads: DataFrame, departments: DataFrame
) -> None:
    """Append the latest hire per department from each employee file."""

    def get_latest_hires(employees_df: DataFrame) -> DataFrame:
        latest_hires_df = hires.latest_hires(employees_df, departments, per_file=True)
        return latest_hires_df.select("file_id", *hires.LATEST_HIRE_LAYOUT)

    _load_employee_files(change, uploads, hires.LATEST_HIRES, get_latest_hires)


def refresh_passed_students(change: Transaction, uploads: DataFrame) -> None:
    """Overwrite the passed students table if the batch has a newer class file than the one loaded."""
    files_df = class_files.filter_class_uploads(uploads)
    candidates_df = files_df.select("arrived_at", "file_id", lit(1).alias("is_new"))
    if LOADED_CLASS_FILE in change.store:
        loaded_file_df = change.store.read(LOADED_CLASS_FILE)
        candidates_df = candidates_df.unionByName(
            loaded_file_df.withColumn("is_new", lit(0))
        )
    sorted_df = candidates_df.orderBy(desc("arrived_at"), desc("file_id"), "is_new")
    latest_file_df, is_new = materialize_with_sum(sorted_df.limit(1), "is_new")
    if is_new or LOADED_CLASS_FILE not in change.store:
        lines_df = class_files.split_data_lines(
            files_df.join(broadcast(latest_file_df), "file_id", "left_semi")
        )
        change.replace(LOADED_CLASS_FILE, latest_file_df.drop("is_new"))
        change.replace(
            results.PASSED_STUDENTS, results.passed_students(lines_df, "file_id")
        )
