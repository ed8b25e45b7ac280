"""Denormalized care-gap records: gap, patient, feedback, attributed source, provider group, market.

A gap counts once for each provider and market row of its member. For reports, duplicate records
are collapsed into a single row weighted by ``copies``. For the record tables, the duplicates are
expanded while the rows are still narrow, before any of the wide joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caremill.operators.joins import repeat_rows
from caremill.plans.gaps import documents, evidence, membership
from caremill.plans.gaps.rules import RuleSet
from caremill.sources.tables import read_tables

_GAP_COLUMNS = (
    "hcc_path",
    "member_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "yos",
    "hcc_code",
    "hcc_description",
    "hcc_model_version",
    "hcc_gap_type",
    "hcc_gap_status",
    "hcc_level_source",
    "dx_source_verification",
)
_OUTCOME_COLUMNS = (
    "action_reason",
    "updated_at",
    "selected_medical_codes",
    "user_first_name",
    "user_last_name",
    "user_npi",
    "feedback_gap_type",
    "feedback_source",
    "decision_category",
    "tin",
    "market",
    "source_bucket",
)


@dataclass(frozen=True)
class RecordSources:
    """The source tables that the records are built from."""

    care_gaps: DataFrame
    gap_diagnoses: DataFrame
    gap_feedback: DataFrame
    patients: DataFrame
    member_providers: DataFrame
    providers: DataFrame
    member_years: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RecordSources":
        return cls(
            *read_tables(spark, data_dir, *(field.name for field in fields(cls)))
        )


def build_enriched_gaps(
    sources: RecordSources, excluded_patients: Sequence[str], spelled_out: bool = False
) -> DataFrame:
    """Enrich gaps with their join keys, patient, provider group, market and ``copies``.

    If ``spelled_out`` is true, duplicates are expanded into separate rows with ``copies`` set to 1.
    """
    assignments = membership.build_member_assignments(
        sources.member_providers, sources.providers, sources.member_years
    )
    if spelled_out:
        assignments = from_record_table(
            repeat_rows(assignments, "copies", key="member_id")
        )
    gaps = documents.with_gap_keys(sources.care_gaps)
    enriched = membership.with_membership(
        gaps, sources.patients, assignments, excluded_patients
    )
    return enriched.selectExpr(
        "*", "gap_type AS hcc_gap_type", "gap_status AS hcc_gap_status"
    )


def build_decision_records(
    sources: RecordSources, rules: RuleSet, excluded_patients: Sequence[str]
) -> DataFrame:
    """Build records without evidence or source attribution, for reports that need no diagnoses."""
    gaps = documents.with_feedback(
        build_enriched_gaps(sources, excluded_patients), sources.gap_feedback
    )
    return gaps.withColumn("decision_category", rules.decision())


def build_enriched_evidence(
    sources: RecordSources, excluded_patients: Sequence[str], spelled_out: bool = False
) -> DataFrame:
    """Join enriched gaps with feedback and diagnosis evidence, independently of any rule set."""
    enriched = build_enriched_gaps(sources, excluded_patients, spelled_out)
    gaps = documents.with_feedback(enriched, sources.gap_feedback)
    return evidence.with_evidence(gaps, sources.gap_diagnoses)


def build_attributed_records(enriched: DataFrame, rules: RuleSet) -> DataFrame:
    """Apply a rule set to the output of ``build_enriched_evidence``."""
    return evidence.apply_rule_set(enriched, rules).withColumns(
        {
            "decision_category": rules.decision(),
            "source_bucket": col("hcc_level_source"),
        }
    )


def build_record_table(spelled_out: DataFrame, rules: RuleSet) -> DataFrame:
    """Build the published record table from ``build_enriched_evidence(..., spelled_out=True)``."""
    columns = [*_GAP_COLUMNS, *rules.record_evidence, *_OUTCOME_COLUMNS]
    return build_attributed_records(spelled_out, rules).select(columns)


def from_record_table(table: DataFrame) -> DataFrame:
    """Convert a published record table to report input by setting the ``copies`` weight to 1."""
    return table.withColumn("copies", lit(1).cast("bigint"))
