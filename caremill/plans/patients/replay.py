"""Compute point-in-time results for logged search and list requests.

The log is not replayed sequentially. Each request gets a sequence number (``moment``), each
document version gets a validity interval over those numbers, and a ``TimeTree`` joins reads to the
versions visible to them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lead,
    sequence,
    sort_array,
    struct,
    when,
)

from caremill.operators.joins import lookup_join
from caremill.operators.ranking import with_row_number
from caremill.operators.time_tree import TimeTree
from caremill.plans.patients import changes, search, validation
from caremill.scratch import materialize

READ_OPS = ("search", "list")

# Sort each document's patches in chunks to limit skew, as one document may receive most of them.
MOMENTS_PER_CHUNK = 1_000_000

_FIXED = ("member_id", "icd_codes")
_PATCHED = ("blood_group", "billed_amount")


def replay_read_requests(
    patients: DataFrame,
    validated_changes: DataFrame,
    requests: DataFrame,
    page_size: int,
) -> DataFrame:
    """Return the result of each search and list request, identifying documents by ``origin``."""
    valid = validation.valid_requests(validated_changes, "create", "patch", "delete")
    writes = valid.select(
        "request_id", "received_at", "op", "doc_path", *_FIXED, *_PATCHED
    )
    all_requests = writes.unionByName(requests.where(col("op").isin(*READ_OPS)), True)
    numbered = with_row_number(all_requests, ["received_at", "request_id"])
    log = materialize(numbered.withColumnRenamed("position", "moment"))
    tree = TimeTree(log.count())

    lifetimes = materialize(_build_document_lifetimes(patients, log, tree))
    versions = _build_version_history(lifetimes, log.where("op = 'patch'"))
    results = _replay_searches(versions, log.where("op = 'search'"), tree).unionByName(
        _replay_list_requests(lifetimes, log.where("op = 'list'"), tree, page_size),
        allowMissingColumns=True,
    )
    reads = log.where(col("op").isin(*READ_OPS)).select("request_id", "op")
    return reads.join(results, "request_id", "left").fillna({"found": 0})


def _build_document_lifetimes(
    patients: DataFrame, log: DataFrame, tree: TimeTree
) -> DataFrame:
    """Return each existing or created document's initial fields and ``[born, gone)`` interval."""
    fields = (*_FIXED, *_PATCHED)
    deleted = (
        log.where("op = 'delete'")
        .groupBy("doc_path")
        .agg(F.min("moment").alias("gone"))
    )
    existing = patients.join(deleted, "doc_path", "left").selectExpr(
        "doc_path", "doc_path AS origin", *fields, "0L AS born", "gone"
    )
    created = log.where("op = 'create'").select(
        changes.origin_from_request().alias("origin"),
        *fields,
        col("moment").alias("born"),
    )
    return existing.unionByName(created, allowMissingColumns=True).fillna(
        {"gone": tree.forever}
    )


def _build_version_history(lifetimes: DataFrame, patches: DataFrame) -> DataFrame:
    """Return each version of a document's searchable fields, valid over ``[moment, until)``."""
    updates = patches.select("doc_path", "moment", *_PATCHED)
    applied = lookup_join(
        updates, lifetimes.drop(*_PATCHED), ["doc_path"], "inner"
    ).where("moment < gone")
    events = lifetimes.withColumn("moment", col("born")).unionByName(applied)
    events = events.withColumn("chunk", expr(f"moment div {MOMENTS_PER_CHUNK}"))

    def latest_non_null_sql(name: str) -> str:
        return f"max(if({name} IS NULL, NULL, struct(moment, {name} AS value)))"

    across_chunks = Window.partitionBy("origin").orderBy("chunk")
    preceding_chunks = across_chunks.rowsBetween(Window.unboundedPreceding, -1)
    chunk_boundaries = (
        events.groupBy("origin", "chunk")
        .agg(
            F.min("moment").alias("first"),
            *(expr(latest_non_null_sql(n)).alias(n) for n in _PATCHED),
        )
        .select(
            "origin",
            "chunk",
            lead("first").over(across_chunks).alias("next_chunk"),
            *(
                F.max(name).over(preceding_chunks).alias(f"earlier_{name}")
                for name in _PATCHED
            ),
        )
    )
    within_chunk = Window.partitionBy("origin", "chunk").orderBy("moment")
    forward_filled = (
        coalesce(expr(latest_non_null_sql(name)).over(within_chunk), f"earlier_{name}")[
            "value"
        ].alias(name)
        for name in _PATCHED
    )
    valid_until = coalesce(
        lead("moment").over(within_chunk), "next_chunk", "gone"
    ).alias("until")
    joined = events.join(chunk_boundaries, ["origin", "chunk"])
    return joined.select("origin", *_FIXED, *forward_filled, "moment", valid_until)


def _replay_searches(
    versions: DataFrame, searches: DataFrame, tree: TimeTree
) -> DataFrame:
    versions_by_node = materialize(versions).withColumn(
        "node", explode(tree.covering("moment", "until"))
    )
    probes = search.parse_search_terms(searches).withColumn(
        "node", explode(tree.above("moment"))
    )
    hits = search.count_hits(
        versions_by_node.withColumnRenamed("origin", "doc_path"), probes, ["node"]
    )
    return hits.groupBy("request_id").agg(
        F.sum("hits").alias("found"), F.min("first_doc_path").alias("first_origin")
    )


def _replay_list_requests(
    lifetimes: DataFrame, list_requests: DataFrame, tree: TimeTree, page_size: int
) -> DataFrame:
    """Fetch the page after the cursor in each ancestor node, then keep the top rows per request."""
    listable = lifetimes.dropna(subset="member_id")
    cursors = lookup_join(
        list_requests.select("request_id", "doc_path", "moment"), listable, ["doc_path"]
    )
    is_active = col("moment") < col("gone")
    cursor_key = [when(is_active, col(n)).alias(n) for n in ("member_id", "origin")]
    probes = cursors.select(
        "request_id", *cursor_key, explode(tree.above("moment")).alias("node")
    )
    nodes = explode(tree.covering("born", "gone")).alias("node")
    docs_by_node = listable.select("member_id", "origin", nodes)

    # A probe sorts immediately after its cursor document, or first if its cursor key is null.
    sort_order = [desc_nulls_first("member_id"), desc("origin"), "request_id"]
    interleaved = with_row_number(
        probes.unionByName(docs_by_node, True), sort_order, ["node"]
    ).selectExpr(
        *probes.columns, "position AS overall", "request_id IS NOT NULL AS is_probe"
    )
    ranked = with_row_number(interleaved, ["overall"], ["node", "is_probe"])
    offset = col("overall") - col("position")
    next_positions = explode(sequence(offset + 1, offset + page_size)).alias("position")
    page_positions = ranked.where("is_probe").select(
        "request_id", "node", next_positions
    )
    documents = ranked.where("NOT is_probe").drop("request_id")

    candidates = sort_array(collect_list(struct("member_id", "origin")), asc=False)
    return (
        lookup_join(page_positions, documents, ["node", "position"], "inner")
        .groupBy("request_id")
        .agg(F.slice(candidates, 1, page_size)["origin"].alias("page"))
        .selectExpr(
            "request_id",
            "bigint(size(page)) AS found",
            "page[0] AS first_origin",
            "array_join(page, ',') AS page_origins",
        )
    )
