"""Join keys and joins for gap, diagnosis and feedback documents, which are related only by path.

Paths have the format ``patients/<patient key>/gaps/<gap key>/<dx or feedback>/<child key>``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    transform,
)

from caremill.functions.text import normalize_code, path_segment
from caremill.operators.versions import get_latest_versions
from caremill.plans.gaps.rules import RuleSet

GAP_KEYS = ("patient_key", "gap_key")
FEEDBACK_VERSION_COLUMNS = ("updated_at", "doc_path")


def with_keys(documents: DataFrame) -> DataFrame:
    """Add the patient and gap keys; each is null where the path is too short."""
    return documents.withColumns(
        {
            "patient_key": path_segment("doc_path", 1),
            "gap_key": path_segment("doc_path", 3),
        }
    )


def with_gap_keys(care_gaps: DataFrame) -> DataFrame:
    """Add the patient and gap keys to gaps, and rename ``doc_path`` to ``hcc_path``.

    A null gap key is replaced with a placeholder containing a slash. Like null, it never matches
    in a join, but it avoids the skew of shuffling all such gaps to the same partition.
    """
    gap_key = coalesce("gap_key", concat(lit("/"), "doc_path"))
    keyed_gaps = with_keys(care_gaps).withColumn("gap_key", gap_key)
    return keyed_gaps.withColumnRenamed("doc_path", "hcc_path")


def with_diagnosis_keys(gap_diagnoses: DataFrame) -> DataFrame:
    return with_keys(gap_diagnoses).withColumn("code", normalize_code("icd_code"))


def with_source_buckets(
    gap_diagnoses: DataFrame, rule_sets: Sequence[RuleSet]
) -> DataFrame:
    """Return each diagnosis with its keys, normalized code and source bucket per rule set."""
    return with_diagnosis_keys(gap_diagnoses).select(
        "doc_path",
        *GAP_KEYS,
        path_segment("doc_path", 5).alias("dx_key"),
        col("code").alias("normalized_code"),
        "source_name",
        *(
            rules.bucket("source_name").alias(f"bucket_{rules.name}")
            for rules in rule_sets
        ),
    )


def get_latest_feedback(gap_feedback: DataFrame) -> DataFrame:
    """Return the latest feedback for each patient and gap."""
    return get_latest_versions(
        with_keys(gap_feedback), GAP_KEYS, FEEDBACK_VERSION_COLUMNS
    )


def with_decision_categories(
    feedback: DataFrame, rule_sets: Sequence[RuleSet]
) -> DataFrame:
    """Return keyed feedback with one decision category column per rule set."""
    categories = (
        rules.category().alias(f"category_{rules.name}") for rules in rule_sets
    )
    return feedback.select(
        *GAP_KEYS, "doc_path", "action_reason", "updated_at", "user_npi", *categories
    )


def selected_codes() -> Column:
    """Return the array of distinct normalized codes selected in a feedback document."""
    return array_distinct(
        transform(array_compact("selected_medical_codes"), normalize_code)
    )


def with_feedback(gaps: DataFrame, gap_feedback: DataFrame) -> DataFrame:
    """Left join keyed gaps to their latest feedback and add a ``has_feedback`` flag."""
    latest_feedback = get_latest_feedback(gap_feedback).withColumnsRenamed(
        {
            "doc_path": "feedback_path",
            "gap_type": "feedback_gap_type",
            "source_name": "feedback_source",
        }
    )
    joined = gaps.join(latest_feedback, list(GAP_KEYS), "left")
    return joined.withColumn("has_feedback", isnotnull("feedback_path"))


def join_gaps_with_feedback(care_gaps: DataFrame, gap_feedback: DataFrame) -> DataFrame:
    return with_feedback(with_gap_keys(care_gaps), gap_feedback)
