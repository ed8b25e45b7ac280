"""Gap evidence: each gap's diagnoses matched against the codes that its provider selected.

A gap's diagnoses are deduplicated to distinct (code, source) pairs before the shuffle. However many
rows a gap has, the size of that set is bounded by the code list and by the gap's own audit string.
Everything else is then computed with array functions within the gap's row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    concat,
    count,
    lit,
    nvl,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from caremill.operators.joins import lookup_join
from caremill.plans.gaps import documents
from caremill.plans.gaps.rules import ANY, BUCKETS, MATCHED, RuleSet, flag_column_name

# Audit string placeholders for a diagnosis with a null code or source.
NO_CODE, NO_SOURCE = "No-Code", "No-Source"

EVIDENCE_COLUMNS = (
    "total_feedback_codes_count",
    "matched_codes_count",
    "distinct_sources_matched",
    "dx_source_count",
    *(
        flag_column_name(bucket, scope)
        for scope in (MATCHED, ANY)
        for bucket in BUCKETS
    ),
    "dx_source_verification",
)


def with_evidence(gaps_with_feedback: DataFrame, gap_diagnoses: DataFrame) -> DataFrame:
    """Add the evidence columns that are independent of rule set: counts, audit string, sources."""
    diagnoses_by_gap = (
        documents.with_diagnosis_keys(gap_diagnoses)
        .groupBy("gap_key")
        .agg(collect_set(struct("icd_code", "code", "source_name")).alias("diagnoses"))
    )
    matched = F.filter("diagnoses", lambda dx: array_contains("selected", dx["code"]))
    audit_entries = sort_array(
        array_distinct(transform("diagnoses", _format_audit_entry))
    )
    audit_string = nvl(
        array_join(audit_entries, " | "), lit(f"{NO_CODE} ({NO_SOURCE})")
    )
    evidence_cols = {
        "total_feedback_codes_count": _distinct_count(col("selected")),
        "matched_codes_count": _distinct_count(col("matched.code")),
        "distinct_sources_matched": _distinct_count(col("matched.source_name")),
        "dx_source_count": _distinct_count(col("diagnoses.source_name")),
        "dx_source_verification": audit_string,
    }
    gaps = gaps_with_feedback.withColumn("selected", documents.selected_codes())
    return (
        lookup_join(gaps, diagnoses_by_gap, ["gap_key"])
        .withColumn("matched", matched)
        .withColumns(evidence_cols)
    )


def apply_rule_set(evidence: DataFrame, rules: RuleSet) -> DataFrame:
    """Add a rule set's source bucket flags and the attributed source, ``hcc_level_source``."""
    column_by_scope = {MATCHED: "matched", ANY: "diagnoses"}
    bucket_cols = {
        f"buckets_{scope}": nvl(
            transform(f"{column}.source_name", rules.bucket), array()
        )
        for scope, column in column_by_scope.items()
    }
    flag_cols = {
        flag_column_name(bucket, scope): array_contains(
            f"buckets_{scope}", bucket
        ).cast("int")
        for scope in column_by_scope
        for bucket in BUCKETS
    }
    flagged = evidence.withColumns(bucket_cols).withColumns(flag_cols)
    return flagged.withColumn("hcc_level_source", rules.credit_rule())


def compare_rule_sets(evidence: DataFrame, rule_sets: Sequence[RuleSet]) -> DataFrame:
    """Count gaps by their attributed source and decision category under each rule set."""
    source_cols = [f"source_{rules.name}" for rules in rule_sets]
    for rules, source_col in zip(rule_sets, source_cols):
        evidence = apply_rule_set(evidence, rules).withColumnRenamed(
            "hcc_level_source", source_col
        )
    category_cols = [
        rules.decision().alias(f"category_{rules.name}") for rules in rule_sets
    ]
    return evidence.groupBy(*source_cols, *category_cols).agg(
        count("*").alias("gap_count")
    )


def _distinct_count(values: Column) -> Column:
    distinct = array_except(values, array(lit(None)))
    return zeroifnull(array_size(distinct)).cast("bigint")


def _format_audit_entry(diagnosis: Column) -> Column:
    code = nvl(diagnosis["icd_code"], lit(NO_CODE))
    source = nvl(diagnosis["source_name"], lit(NO_SOURCE))
    return concat(code, lit(" ("), source, lit(")"))
