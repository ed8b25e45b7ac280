"""Incrementally update the stored gap attributions table from new feedback only.

Each row records the version of the feedback it was computed from. Only a later version can
supersede it, so earlier feedback never has to be reread. The table is bucketed by the keys that
feedback references, so a merge reads only the buckets that it may change.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from caremill.operators.joins import lookup_join
from caremill.plans.gaps import documents
from caremill.plans.gaps.documents import GAP_KEYS
from caremill.plans.gaps.evidence import apply_rule_set, with_evidence
from caremill.plans.gaps.rules import RuleSet
from caremill.scratch import materialize
from caremill.sources.store import TableStore

ATTRIBUTIONS_TABLE = "gap_attributions"


def _compute_attributions(
    gaps: DataFrame,
    diagnoses: DataFrame,
    feedback: DataFrame,
    rules: RuleSet,
    *passthrough_cols: str
) -> DataFrame:
    evidence = with_evidence(
        documents.join_gaps_with_feedback(gaps, feedback), diagnoses
    )
    return apply_rule_set(evidence, rules).select(
        *GAP_KEYS,
        "hcc_path",
        "gap_type",
        "updated_at",
        "feedback_path",
        col("hcc_level_source").alias("source"),
        rules.decision().alias("category"),
        *passthrough_cols,
    )


def store_attributions(
    store: TableStore,
    care_gaps: DataFrame,
    gap_diagnoses: DataFrame,
    gap_feedback: DataFrame,
    rules: RuleSet,
) -> None:
    """Compute every gap's attributed source and decision, and overwrite the stored table."""
    store.replace(
        ATTRIBUTIONS_TABLE,
        _compute_attributions(care_gaps, gap_diagnoses, gap_feedback, rules),
    )


def merge_feedback(
    store: TableStore, gap_diagnoses: DataFrame, new_feedback: DataFrame, rules: RuleSet
) -> DataFrame:
    """Upsert the gaps superseded by ``new_feedback``; return those with a new source or category."""
    incoming_versions = documents.get_latest_feedback(new_feedback).select(
        *GAP_KEYS,
        struct("updated_at", col("doc_path").alias("feedback_path")).alias("arrived"),
    )
    stored = store.around(ATTRIBUTIONS_TABLE, documents.with_keys(new_feedback))
    # Structs compare field by field with nulls first, so any feedback supersedes a row with none.
    stale_gaps = materialize(
        lookup_join(
            stored.withColumnRenamed("hcc_path", "doc_path"),
            incoming_versions,
            GAP_KEYS,
            "inner",
        )
        .where(col("arrived") > struct("updated_at", "feedback_path"))
        .selectExpr(
            "doc_path", "gap_type", "source AS old_source", "category AS old_category"
        )
    )
    stale_keys = documents.with_keys(stale_gaps).select("gap_key").distinct()
    diagnoses = lookup_join(
        documents.with_keys(gap_diagnoses), stale_keys, ["gap_key"], "left_semi"
    )
    old_value_cols = ("old_source", "old_category")
    updates = materialize(
        _compute_attributions(
            stale_gaps, diagnoses, new_feedback, rules, *old_value_cols
        )
    )
    with store.transaction() as txn:
        txn.upsert(
            ATTRIBUTIONS_TABLE,
            updates.drop(*old_value_cols),
            [*GAP_KEYS, "hcc_path"],
            bucket_by=GAP_KEYS,
        )
    return updates.selectExpr(
        "hcc_path",
        "old_source",
        "source AS new_source",
        "old_category",
        "category AS new_category",
    ).where("old_source != new_source OR old_category IS DISTINCT FROM new_category")
