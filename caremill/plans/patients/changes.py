"""Apply change requests to the stored patient documents and their reports.

Requests are logically ordered by ``received_at`` and ``request_id``, but applying them is
idempotent and independent of processing order and batching: a new document's key is derived from
its request, each patched field is versioned by the request that set it, and deletes are permanent
because only a create inserts documents.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    sha2,
    struct,
    unix_micros,
)

from caremill.operators.joins import lookup_join
from caremill.operators.versions import get_newer_records
from caremill.plans.patients import validation
from caremill.plans.patients.validation import (
    CREATE_FIELDS,
    PATCH_FIELDS,
    REPORT_FIELDS,
)
from caremill.scratch import materialize
from caremill.sources.store import TableStore, Transaction

PATIENTS = "patients"
REPORTS = "patient_reports"
REJECTED = "rejected_requests"
CHANGE_OPS = ("create", "patch", "report", "delete")

# Every patient has at most one report, stored under this id.
REPORT_ID = "report1"

_PATCHED_FIELDS = (*PATCH_FIELDS, "updated_at")
_FIELD_VERSION_TYPE = "struct<received_at: timestamp, request_id: bigint>"
_FIELD_VERSIONS_TYPE = (
    f"struct<{', '.join(f'{name}: {_FIELD_VERSION_TYPE}' for name in _PATCHED_FIELDS)}>"
)


def add_store_metadata(patients: DataFrame, origin: Column | None = None) -> DataFrame:
    """Add the metadata columns ``origin`` and ``set_by`` (per-field versions, initially null)."""
    origin = col("doc_path") if origin is None else origin
    return patients.withColumns(
        {"origin": origin, "set_by": lit(None).cast(_FIELD_VERSIONS_TYPE)}
    )


def initialize_collection(store: TableStore, patients: DataFrame) -> TableStore:
    """Seed the store with ``patients`` unless the table already exists."""
    if PATIENTS not in store:
        store.replace(PATIENTS, add_store_metadata(patients))
    return store


def apply_requests(
    change: Transaction, requests: DataFrame, ops: tuple[str, ...] = CHANGE_OPS
) -> DataFrame:
    """Apply valid ``ops`` requests, quarantine invalid ones, and return the validation results."""
    validated = materialize(
        validation.validate_requests(requests.where(col("op").isin(*ops)))
    )
    valid_by_op = {op: validation.valid_requests(validated, op) for op in ops}
    if "report" in valid_by_op:
        _upsert_reports(change, valid_by_op.pop("report"))
    if valid_by_op:
        _apply_document_changes(change, valid_by_op)

    rejected = validation.rejected_requests(validated)
    if "patch" in valid_by_op:
        unmatched = _exclude_existing_documents(valid_by_op["patch"], change.store)
        unmatched_with_errors = unmatched.withColumn("errors", lit("no_document"))
        rejected = rejected.unionByName(
            validation.rejected_requests(unmatched_with_errors)
        )
    change.upsert(REJECTED, rejected, ["request_id"])
    return validated


def _apply_document_changes(
    change: Transaction, valid_by_op: Mapping[str, DataFrame]
) -> None:
    """Apply creates, patches and deletes in a single upsert."""
    store = change.store
    upserts = store.read(PATIENTS).limit(0)
    deletes = None
    if "create" in valid_by_op:
        upserts = upserts.unionByName(
            _exclude_existing_documents(
                _build_new_documents(valid_by_op["create"]), store
            )
        )
    if "patch" in valid_by_op:
        patients = store.around(PATIENTS, valid_by_op["patch"])
        upserts = upserts.unionByName(_apply_patches(patients, valid_by_op["patch"]))
    if "delete" in valid_by_op:
        deletes = valid_by_op["delete"].select("doc_path").dropna().distinct()
        upserts = upserts.join(deletes, "doc_path", "left_anti")
    change.upsert(PATIENTS, upserts, ["doc_path"], deletes)


def _exclude_existing_documents(df: DataFrame, store: TableStore) -> DataFrame:
    """Return rows whose ``doc_path`` is not in the store, shuffling only referenced documents."""
    paths = df.select("doc_path").distinct()
    existing = (
        store.around(PATIENTS, paths)
        .select("doc_path")
        .join(paths, "doc_path", "left_semi")
    )
    return lookup_join(df, existing, ["doc_path"], "left_anti")


def origin_from_request() -> Column:
    """Build the ``origin`` value for a document inserted by a create request."""
    return concat(lit("request:"), col("request_id").cast("string"))


def _build_new_documents(creates: DataFrame) -> DataFrame:
    request_id = col("request_id").cast("string")
    hash_input = concat_ws(
        ":", request_id, unix_micros("received_at").cast("string"), "body"
    )
    documents = creates.withColumns(
        {
            "doc_path": concat(lit("patients/"), sha2(hash_input, 224)),
            "created_at": col("received_at"),
            "updated_at": lit(None).cast("timestamp"),
        }
    )
    with_metadata = add_store_metadata(documents, origin_from_request())
    return with_metadata.select(
        "doc_path", *CREATE_FIELDS, "created_at", "updated_at", "origin", "set_by"
    )


def _apply_patches(patients: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the documents targeted by ``patches``, merged with last-write-wins per field."""

    def get_latest_update(name: str) -> Column:
        versioned_value = (
            f"struct(struct(received_at, request_id) AS stamp, {name} AS value)"
        )
        return expr(
            f"max({versioned_value}) FILTER (WHERE {name} IS NOT NULL) AS new_{name}"
        )

    def merge_field(name: str, subfield: str, current: str) -> Column:
        is_newer = f"set_by.{name} IS NULL OR new_{name}.stamp > set_by.{name}"
        return expr(
            f"coalesce(if({is_newer}, new_{name}.{subfield}, NULL), {current}) AS {name}"
        )

    updates = (
        patches.withColumn("updated_at", col("received_at"))
        .groupBy("doc_path")
        .agg(*map(get_latest_update, _PATCHED_FIELDS))
    )
    values = {name: merge_field(name, "value", name) for name in _PATCHED_FIELDS}
    versions = struct(
        *(merge_field(name, "stamp", f"set_by.{name}") for name in _PATCHED_FIELDS)
    )
    merged = patients.join(updates, "doc_path").withColumns(
        {**values, "set_by": versions}
    )
    return merged.select(patients.columns)


def _upsert_reports(change: Transaction, requests: DataFrame) -> None:
    reports = requests.select(
        col("doc_path").alias("parent_path"),
        lit(REPORT_ID).alias("doc_id"),
        *REPORT_FIELDS,
        col("received_at").alias("updated_at"),
        "request_id",
    )
    keys = ["parent_path", "doc_id"]
    newer = get_newer_records(
        reports, change.store.get(REPORTS), keys, ["updated_at", "request_id"]
    )
    change.upsert(REPORTS, newer, keys)
