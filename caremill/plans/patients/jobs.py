"""Patient jobs.

Write jobs modify the collection at ``output``, which defaults to a new shared directory. The first
write job at that location seeds the collection from the ``patients`` source table. Read jobs see
these changes when the same location is passed as ``collection``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnull, lit

from caremill.plans.patients import (
    changes,
    identity,
    paging,
    replay,
    search,
    validation,
)
from caremill.plans.patients.changes import PATIENTS, REJECTED, REPORTS
from caremill.scratch import materialize
from caremill.sources.store import TableStore
from caremill.sources.tables import read_repartitioned, read_table

PROFILE_COLUMNS = (
    "member_id",
    "first_name",
    "last_name",
    "blood_group",
    "billed_amount",
)
SUMMARY_COLUMNS = ("doc_path", *PROFILE_COLUMNS, "created_at", "updated_at")


def _read_requests(spark: SparkSession, data_dir: str, *ops: str) -> DataFrame:
    requests = read_repartitioned(spark, data_dir, "patient_requests", "request_id")
    return requests.where(col("op").isin(*ops))


def _read_documents(
    spark: SparkSession, data_dir: str, collection: str | None
) -> DataFrame:
    if collection:
        return TableStore(spark, collection).read(PATIENTS).drop("origin", "set_by")
    return read_table(spark, data_dir, "patients")


def _apply_change_requests(
    spark: SparkSession, data_dir: str, output: str | None, op: str
) -> DataFrame:
    patients = read_table(spark, data_dir, "patients")
    store = changes.initialize_collection(TableStore(spark, output), patients)
    with store.transaction() as txn:
        changes.apply_requests(txn, _read_requests(spark, data_dir, op), (op,))
    return store.read(PATIENTS)


def patient_request_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split change requests into a typed table of valid requests and a quarantine table."""
    ops = validation.OPS_WITH_BODY
    validated = materialize(
        validation.validate_requests(_read_requests(spark, data_dir, *ops))
    )
    with TableStore(spark, output).transaction() as txn:
        valid, rejected = txn.replace_all(
            {
                "valid_requests": validation.valid_requests(validated, *ops).drop(
                    "body"
                ),
                REJECTED: validation.rejected_requests(validated),
            }
        ).values()
    return valid.unionByName(rejected, allowMissingColumns=True).select(
        "request_id", "op", isnull("errors").alias("valid"), "errors"
    )


def patient_bulk_insert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert a patient for each valid create request that has not been applied yet."""
    return _apply_change_requests(spark, data_dir, output, "create").select(
        "origin",
        *SUMMARY_COLUMNS,
        "date_of_birth",
        array_size("icd_codes").alias("icd_count")
    )


def patient_bulk_patch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each patched field to its latest value and quarantine invalid or unmatched patches."""
    return _apply_change_requests(spark, data_dir, output, "patch").select(
        *SUMMARY_COLUMNS
    )


def patient_bulk_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the requested documents without cascading to their reports and gaps."""
    return _apply_change_requests(spark, data_dir, output, "delete").select(
        *SUMMARY_COLUMNS
    )


def patient_report_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest valid report for each patient path, whether or not the patient exists."""
    store = TableStore(spark, output)
    with store.transaction() as txn:
        changes.apply_requests(
            txn, _read_requests(spark, data_dir, "report"), ("report",)
        )
    return store.read(REPORTS).drop("request_id")


def patient_bulk_restamp(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Set all ``created_at`` and ``updated_at`` timestamps to ``now``, e.g. after a migration."""
    store = TableStore(spark, output)
    patients = store.get(PATIENTS) or changes.add_store_metadata(
        read_table(spark, data_dir, "patients")
    )
    updated = patients.withColumns({"created_at": lit(now), "updated_at": lit(now)})
    return store.replace(PATIENTS, updated).select(*SUMMARY_COLUMNS)


def patient_log_replay(
    spark: SparkSession, data_dir: str, output: str | None = None, page_size: int = 10
) -> DataFrame:
    """Apply the full request log and return point-in-time results for search and list requests."""
    patients = read_table(spark, data_dir, "patients")
    requests = _read_requests(spark, data_dir, *changes.CHANGE_OPS, *replay.READ_OPS)
    store = changes.initialize_collection(TableStore(spark, output), patients)
    with store.transaction() as txn:
        validated = changes.apply_requests(txn, requests)
    return replay.replay_read_requests(patients, validated, requests, page_size)


def patient_search(
    spark: SparkSession,
    data_dir: str,
    blood_group: str | None = "O+",
    icd_code: str | None = "QZ10.1",
    member_id: str | None = "M000000007",
    collection: str | None = None,
) -> DataFrame:
    """Search for high-cost patients by blood group and diagnosis, or any patient by member id."""
    patients = _read_documents(spark, data_dir, collection)
    matches = search.find_patients(patients, blood_group, icd_code, member_id)
    return matches.select("doc_path", *PROFILE_COLUMNS, "patient_details")


def patient_search_batch(
    spark: SparkSession, data_dir: str, collection: str | None = None
) -> DataFrame:
    """Replay all logged searches and return the hit count and first hit of each."""
    patients = _read_documents(spark, data_dir, collection)
    return search.count_hits(
        patients, search.parse_search_terms(_read_requests(spark, data_dir, "search"))
    )


def patient_next_page(
    spark: SparkSession,
    data_dir: str,
    cursor: str | None = None,
    page_size: int = 10,
    collection: str | None = None,
) -> DataFrame:
    """Fetch the page after a cursor without assigning row numbers to the whole collection."""
    return paging.get_page_after(
        _read_documents(spark, data_dir, collection), cursor, page_size
    )


def patient_cursor_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 10,
    collection: str | None = None,
) -> DataFrame:
    """Replay all logged list requests and return the page after each request's cursor."""
    patients = _read_documents(spark, data_dir, collection)
    return paging.get_requested_pages(
        patients, _read_requests(spark, data_dir, "list"), page_size
    )


def patient_page_export(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 10,
    collection: str | None = None,
) -> DataFrame:
    """Precompute every page of the collection, along with its next-page cursor."""
    return paging.paginate(_read_documents(spark, data_dir, collection), page_size)


def patient_identity_groups(
    spark: SparkSession, data_dir: str, collection: str | None = None
) -> DataFrame:
    """Group patient documents by person, across name and member id changes."""
    return identity.resolve_identity_groups(
        _read_documents(spark, data_dir, collection)
    )


def patient_same_member_pairs(
    spark: SparkSession, data_dir: str, collection: str | None = None
) -> DataFrame:
    """Pair documents that share a member id for manual duplicate review."""
    return identity.pair_same_member_documents(
        _read_documents(spark, data_dir, collection)
    )
