"""Streaming jobs.

Each job writes its tables and checkpoint to ``output`` (by default a new shared directory) and
resumes from that checkpoint when rerun. It processes all available data and returns its result
table, or runs continuously if ``every`` is set to a trigger interval. Jobs that consume uploads
can monitor an ``inbox`` directory of raw files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caremill.plans.claims.jobs import SUMMARY_COLUMNS
from caremill.plans.gaps.records import RecordSources
from caremill.plans.gaps.rules import DEFAULT_CONFIG, GapConfig
from caremill.plans.organisation import hires, loading
from caremill.plans.patients import changes
from caremill.plans.patients.jobs import PROFILE_COLUMNS
from caremill.plans.students.results import PASSED_STUDENTS
from caremill.scratch import materialize
from caremill.sources.store import TableStore
from caremill.sources.tables import read_table, stream_table
from caremill.sources.uploads import read_uploads, stream_uploads
from caremill.streaming import claims, feedback, uploads
from caremill.streaming.runner import run_stream


def stream_employee_dedupe_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Deduplicate each employee file by employee and append it to the final table."""
    store = TableStore(spark, output)
    uploads_df = stream_uploads(spark, data_dir, inbox)
    run_stream(uploads_df, store, uploads.append_latest_records, every)
    return store.read(hires.FINAL_EMPLOYEES)


def stream_latest_hire_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Append the latest hire per department from each incoming employee file."""
    store = TableStore(spark, output)
    departments_df = loading.get_accepted_rows(
        read_uploads(spark, data_dir, inbox), "departments"
    )
    batch_handler = partial(
        uploads.append_latest_hires, departments=materialize(departments_df)
    )
    uploads_df = stream_uploads(spark, data_dir, inbox)
    run_stream(uploads_df, store, batch_handler, every)
    return store.read(hires.LATEST_HIRES)


def stream_students_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Keep the passed students table in sync with the latest class file."""
    store = TableStore(spark, output)
    uploads_df = stream_uploads(spark, data_dir, inbox)
    run_stream(uploads_df, store, uploads.refresh_passed_students, every)
    return store.read(PASSED_STUDENTS)


def stream_latest_feedback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    config: GapConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Maintain the latest provider feedback per gap, handling late and duplicate deliveries."""
    store = TableStore(spark, output)
    batch_handler = partial(feedback.upsert_latest, rule_sets=[config.v1, config.v2])
    run_stream(
        stream_table(spark, data_dir, "gap_feedback"), store, batch_handler, every
    )
    return store.read(feedback.LATEST_FEEDBACK)


def stream_provider_scorecard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    config: GapConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Refresh the provider scorecard after each micro-batch of feedback."""
    store = TableStore(spark, output)
    weights_df = feedback.compute_gap_weights(
        RecordSources.read(spark, data_dir), config.excluded_patients
    )
    batch_handler = partial(
        feedback.update_scorecard, weights=materialize(weights_df), rules=config.v1
    )
    run_stream(
        stream_table(spark, data_dir, "gap_feedback"), store, batch_handler, every
    )
    return store.read(feedback.SCORECARD)


def stream_claims_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of the current version of each claim and return its summary columns."""
    store = TableStore(spark, output)
    run_stream(
        stream_table(spark, data_dir, "claims"), store, claims.upsert_claims, every
    )
    current_claims_df = store.read(claims.CURRENT_CLAIMS)
    return current_claims_df.select(*SUMMARY_COLUMNS, "last_updated_at", "loaded_at")


def stream_encounter_matching(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    threshold_days: int = 7,
) -> DataFrame:
    """Match each incoming encounter exactly once to the best claim for the same member."""
    store = TableStore(spark, output)
    batch_handler = partial(
        claims.append_matches,
        claims=read_table(spark, data_dir, "claims"),
        member_providers=read_table(spark, data_dir, "member_providers"),
        threshold_days=threshold_days,
    )
    run_stream(stream_table(spark, data_dir, "encounters"), store, batch_handler, every)
    return store.read(claims.MATCHES)


def stream_patient_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply patient service requests and return the resulting documents with their report links."""
    patients_df = read_table(spark, data_dir, "patients")
    store = changes.initialize_collection(TableStore(spark, output), patients_df)
    requests_df = stream_table(spark, data_dir, "patient_requests")
    run_stream(requests_df, store, changes.apply_requests, every)
    report_links_df = store.read(changes.REPORTS).selectExpr(
        "parent_path AS doc_path", "report_link"
    )
    documents_df = store.read(changes.PATIENTS).join(
        report_links_df, "doc_path", "left"
    )
    return documents_df.select(
        "origin", *PROFILE_COLUMNS, "created_at", "updated_at", "report_link"
    )
