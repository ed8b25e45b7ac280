"""Micro-batch handlers for provider feedback. There is no watermark, so late data is never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremill.operators.joins import union_all
from caremill.operators.versions import get_newer_records
from caremill.plans.gaps import documents, records, reports
from caremill.plans.gaps.documents import FEEDBACK_VERSION_COLUMNS, GAP_KEYS
from caremill.plans.gaps.rules import RuleSet
from caremill.scratch import materialize
from caremill.sources.store import Transaction

LATEST_FEEDBACK = "latest_feedback"
SCORECARD = "provider_scorecard"
COUNTED_FEEDBACK = "counted_feedback"
TALLY = "reason_tally"

_AGGREGATION_KEYS = ("user_first_name", "user_last_name", "user_npi", "action_reason")


def _filter_newer_feedback(
    change: Transaction, feedback: DataFrame, table_name: str
) -> DataFrame:
    keyed_df = documents.with_keys(feedback)
    return get_newer_records(
        keyed_df,
        change.store.around(table_name, keyed_df),
        GAP_KEYS,
        FEEDBACK_VERSION_COLUMNS,
    )


def upsert_latest(
    change: Transaction, feedback: DataFrame, rule_sets: Sequence[RuleSet]
) -> None:
    """Upsert the latest feedback for each gap, unless the stored feedback is up to date."""
    updates_df = _filter_newer_feedback(change, feedback, LATEST_FEEDBACK)
    change.upsert(
        LATEST_FEEDBACK,
        documents.with_decision_categories(updates_df, rule_sets),
        GAP_KEYS,
    )


def compute_gap_weights(
    sources: records.RecordSources, excluded_patients: Sequence[str]
) -> DataFrame:
    """Count the records per gap, which is the weight given to a decision on that gap."""
    enriched_gaps_df = records.build_enriched_gaps(sources, excluded_patients)
    return enriched_gaps_df.groupBy(*GAP_KEYS).agg(F.sum("copies").alias("copies"))


def update_scorecard(
    change: Transaction, feedback: DataFrame, weights: DataFrame, rules: RuleSet
) -> None:
    """Add new decisions, retract the ones they supersede, and publish the scorecard.

    The scorecard is built from running totals per provider and reason to avoid a full recompute.
    """
    store = change.store
    updates_df = _filter_newer_feedback(change, feedback, COUNTED_FEEDBACK)
    weighted_df = materialize(
        updates_df.select(
            *GAP_KEYS, *FEEDBACK_VERSION_COLUMNS, *_AGGREGATION_KEYS
        ).join(weights, list(GAP_KEYS))
    )
    count_dfs = [weighted_df.select(*_AGGREGATION_KEYS, "copies")]
    if TALLY in store:
        existing_df = store.around(COUNTED_FEEDBACK, weighted_df)
        superseded_df = existing_df.join(weighted_df, list(GAP_KEYS), "left_semi")
        count_dfs += [
            store.read(TALLY),
            superseded_df.selectExpr(*_AGGREGATION_KEYS, "-copies AS copies"),
        ]
    totals_df = (
        union_all(count_dfs)
        .groupBy(*_AGGREGATION_KEYS)
        .agg(F.sum("copies").alias("copies"))
    )

    change.upsert(COUNTED_FEEDBACK, weighted_df, GAP_KEYS)
    tally_df = change.replace(TALLY, totals_df.where("copies > 0"))
    categorized_df = tally_df.withColumn("decision_category", rules.category())
    change.replace(SCORECARD, reports.provider_scorecard(categorized_df))
