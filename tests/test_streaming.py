import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from caremill.plans.organisation import hires
from caremill.sources.store import TableStore
from caremill.streaming import jobs
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    read_source_table,
    get_reference_sql,
    utc,
)
from tests.test_uploads import make_student_csv_line

SOURCE_TABLE_BY_JOB = {
    "stream_employee_dedupe_append": "inbox_files",
    "stream_latest_hire_append": "inbox_files",
    "stream_students_refresh": "inbox_files",
    "stream_latest_feedback": "gap_feedback",
    "stream_provider_scorecard": "gap_feedback",
    "stream_claims_upsert": "claims",
    "stream_encounter_matching": "encounters",
    "stream_patient_changes": "patient_requests",
}


def remove_checkpoint_commit(output_dir, batch_id: int) -> None:
    """Simulate a crash between the store commit and Spark's checkpoint commit."""
    for commit_file in (output_dir / "_checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize("name, table", SOURCE_TABLE_BY_JOB.items())
def test_result_is_independent_of_order_batching_restarts_and_replays(
    spark, odd_dir, tmp_path, name, table
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    shutil.copytree(
        odd_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    rows = read_source_table(odd_dir, table)
    rng = Random(1)
    # Departments must be in the first batch; all other rows are assigned to a random batch.
    batch_assignments = [
        0 if row.get("file_name", "").startswith("departments/") else rng.randrange(3)
        for row in rows.to_pylist()
    ]
    for batch_id in range(3):
        add_rows(
            data_dir,
            table,
            rows.filter([assigned_id == batch_id for assigned_id in batch_assignments]),
        )
        result_df = getattr(jobs, name)(spark, str(data_dir), str(output_dir))
        if batch_id == 1:
            remove_checkpoint_commit(output_dir, batch_id)
    assert TableStore(spark, output_dir).last_batch_id == 2
    assert_matches_sql(result_df, odd_dir, get_reference_sql(name))


def write_inbox_file(data_dir, name: str, text: str, mtime: int) -> None:
    path = data_dir / "inbox" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (mtime, mtime))


def run_streaming_job(job, spark, data_dir):
    return job(
        spark, str(data_dir), str(data_dir / "output"), inbox=str(data_dir / "inbox")
    )


@pytest.mark.parametrize(
    "job", [jobs.stream_employee_dedupe_append, jobs.stream_latest_hire_append]
)
def test_stages_only_latest_accepted_file_in_batch(spark, tmp_path, job):
    for name, emp_id, mtime in [
        ("a", "1", 10),
        ("b", "2", 30),
        ("c", "3", 20),
        ("d", "x", 40),
    ]:
        write_inbox_file(
            tmp_path, f"employees/{name}.csv", f"header\n{emp_id},,,,,", mtime
        )
    assert run_streaming_job(job, spark, tmp_path).count() == 3
    staging_df = TableStore(spark, tmp_path / "output").read("employees_staging")
    assert_rows_equal(staging_df.select("emp_id"), [(2,)])


def test_students_refresh_uses_latest_class_file_even_without_passing_students(
    spark, tmp_path
):
    def refresh_and_get_ages():
        refreshed_df = run_streaming_job(jobs.stream_students_refresh, spark, tmp_path)
        return refreshed_df.select("student_age")

    write_inbox_file(
        tmp_path, "students/notes.txt", f"header\n{make_student_csv_line(age='15')}", 9
    )
    assert_rows_equal(refresh_and_get_ages(), [])
    write_inbox_file(
        tmp_path, "students/b c.csv", f"header\n{make_student_csv_line(age='16')}", 5
    )
    assert_rows_equal(refresh_and_get_ages(), [(16,)])
    write_inbox_file(
        tmp_path, "students/late.csv", f"header\n{make_student_csv_line(age='17')}", 4
    )
    write_inbox_file(
        tmp_path, "students/c.CSV", f"header\n{make_student_csv_line(age='18')}", 6
    )
    assert_rows_equal(refresh_and_get_ages(), [(16,)])
    write_inbox_file(tmp_path, "students/d.csv", "header", 7)
    assert_rows_equal(refresh_and_get_ages(), [])


def test_stages_late_arriving_file_and_reports_rejected_files(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    seconds_per_year = 365 * 86400
    (tmp_path / "inbox").mkdir()
    assert_rows_equal(
        run_streaming_job(jobs.stream_employee_dedupe_append, spark, tmp_path), []
    )
    write_inbox_file(
        tmp_path, "employees/a.csv", "header\n1,,,,,", 2 * seconds_per_year
    )
    write_inbox_file(
        tmp_path, "employees/b.csv", "header\nx,,,,,", 2 * seconds_per_year
    )
    run_streaming_job(jobs.stream_employee_dedupe_append, spark, tmp_path)
    write_inbox_file(
        tmp_path,
        "employees/a year late.csv",
        "header\n2,,,,,\n2,,,,,",
        seconds_per_year,
    )
    result_df = run_streaming_job(jobs.stream_employee_dedupe_append, spark, tmp_path)

    store = TableStore(spark, output_dir)
    assert_rows_equal(result_df.select("emp_id"), [(1,), (2,)])
    assert_rows_equal(store.read("employees_staging").select("emp_id"), [(2,), (2,)])
    rejected_df = store.read("rejected_files").drop("file_id")
    assert_rows_equal(
        rejected_df, [("employees/b.csv", "line 2: emp_id is not a bigint")]
    )


def test_failed_transform_is_logged_raised_and_retried_on_restart(
    spark, tmp_path, monkeypatch, caplog
):
    add_rows(
        tmp_path,
        "inbox_files",
        [(1, "employees/a.csv", utc(2026, 1, 1), "header\n7,,,,,")],
    )
    output_dir = str(tmp_path / "output")
    (tmp_path / "broken.sql").write_text("SELECT no_such_column FROM {employees}")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(hires, "LATEST_HIRE_SQL", tmp_path / "broken.sql")
        jobs.stream_latest_hire_append(spark, str(tmp_path), output_dir)
    assert "failed and changed nothing" in caplog.text
    assert not TableStore(spark, output_dir).tables
    assert_rows_equal(
        jobs.stream_latest_hire_append(spark, str(tmp_path), output_dir).select("id"),
        [(7,)],
    )


def test_resuming_stream_without_checkpoint_raises(spark, odd_dir, tmp_path):
    jobs.stream_latest_feedback(spark, odd_dir, str(tmp_path / "a"))
    shutil.copytree(
        tmp_path / "a", tmp_path / "b", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(RuntimeError, match="is gone"):
        jobs.stream_latest_feedback(spark, odd_dir, str(tmp_path / "b"))


def test_running_stream_processes_new_files(spark, tmp_path):
    output_dir = str(tmp_path / "output")

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while TableStore(spark, output_dir).last_batch_id < batch_id:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    add_rows(tmp_path, "claims", [{"claim_id": "C1", "paid_amount": 1}])
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            jobs.stream_claims_upsert, spark, str(tmp_path), output_dir, "1 second"
        )
        try:
            wait_for_batch(0)
            add_rows(tmp_path, "claims", [{"claim_id": "C1", "paid_amount": 2}])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(
        stream_future.result().select("claim_id", "paid_amount"), [("C1", 2.0)]
    )
