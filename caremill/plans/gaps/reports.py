"""Care-gap reports. Each input row is weighted by ``copies``, its number of identical records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    lit,
    upper,
    when,
)

from caremill.functions.aggregates import concat_distinct, percent, weighted_count
from caremill.functions.text import full_name, normalize_code
from caremill.operators.joins import lookup_join, repeat_rows
from caremill.plans.gaps.history import CONDITION_KEYS
from caremill.plans.gaps.rules import ACCEPTED, DECISIONS, DISMISSED, VALID

KNOWN, SUSPECTED = "Known", "Suspected"

# Count column for each action reason, grouped by the decision total it follows in the output.
REASON_COLUMNS = {
    DISMISSED: {
        "CONDITION_RESOLVED_OR_NOT_PRESENT": "dismissed_condition_resolved",
        "OTHER_/_MISSING_INFORMATION": "dismissed_missing_info",
        "PATIENT_UNQUALIFIED": "dismissed_patient_unqualified",
    },
    VALID: {
        "AGREE_WITHOUT_WRITEBACK": "valid_agree_no_wb",
        "PENDING_ADDITIONAL_TESTING_OR_CONSULT": "valid_pending_additional_testing_or_consult",
        "WILL_EVALUATE_NEXT_VISIT": "valid_will_evaluate_next_visit",
    },
    ACCEPTED: {"ADD": "accept_add", "AUTO_RESOLVED": "accept_auto_resolved"},
}


def _weighted_count_where(column: str, value: str) -> Column:
    return weighted_count(col(column) == value, "copies")


def _decision_counts() -> list[Column]:
    return [
        _weighted_count_where("decision_category", d).alias(f"count_{d.lower()}")
        for d in DECISIONS
    ]


def _percent_of_total(count: Column) -> Column:
    return percent(count, F.sum("copies"))


def _filter_decided(records: DataFrame) -> DataFrame:
    return records.where(col("decision_category").isin(*DECISIONS))


def _build_scorecard(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the total, distinct reasons and decision counts per group, largest group first."""
    scorecard = records.groupBy(*keys).agg(
        F.sum("copies").alias("total_codes"),
        concat_distinct("action_reason", ", ").alias("action_reasons_present"),
        _weighted_count_where("decision_category", ACCEPTED).alias("accept_count"),
        _weighted_count_where("decision_category", VALID).alias("valid_count"),
        _weighted_count_where("decision_category", DISMISSED).alias("dismissed_count"),
    )
    return scorecard.orderBy(desc("total_codes"))


def decision_rates(records: DataFrame) -> DataFrame:
    """Count decisions on known and suspected gaps, with percentages of all gaps in each group."""
    keys = ["market", "tin", "hcc_gap_type"]
    percentages = [
        _percent_of_total(_weighted_count_where("decision_category", d)).alias(
            f"pct_{d.lower()}"
        )
        for d in DECISIONS
    ]
    known_or_suspected = records.where(col("hcc_gap_type").isin(KNOWN, SUSPECTED))
    return (
        known_or_suspected.groupBy(keys)
        .agg(*_decision_counts(), *percentages)
        .orderBy(keys)
    )


def reasons_by_source(records: DataFrame) -> DataFrame:
    """Count decisions and their action reasons by attributed source and gap type."""
    counts = []
    for decision, reasons in REASON_COLUMNS.items():
        counts.append(
            _weighted_count_where("decision_category", decision).alias(
                f"total_{decision.lower()}"
            )
        )
        for reason, column_name in reasons.items():
            counts.append(
                _weighted_count_where("action_reason", reason).alias(column_name)
            )
    keys = ["source_bucket", "hcc_gap_type"]
    return records.groupBy(keys).agg(*counts).orderBy(keys)


def by_condition(records: DataFrame) -> DataFrame:
    """Summarize gaps and decisions per condition, including gaps without feedback."""
    return _build_scorecard(records, "hcc_code", "hcc_description")


def provider_scorecard(records: DataFrame) -> DataFrame:
    """Summarize decisions per provider, counting only categorized feedback."""
    provider = full_name("user_first_name", "user_last_name").alias(
        "provider_full_name"
    )
    return _build_scorecard(_filter_decided(records), provider, "user_npi")


def gap_mix(records: DataFrame) -> DataFrame:
    """Count suspected, known and closed gaps by market and provider group."""
    suspect_count = _weighted_count_where("hcc_gap_type", SUSPECTED)
    known_count = _weighted_count_where("hcc_gap_type", KNOWN)
    return records.groupBy("market", "tin").agg(
        suspect_count.alias("total_suspects"),
        _percent_of_total(suspect_count).alias("suspect_pct"),
        known_count.alias("total_known"),
        _percent_of_total(known_count).alias("known_pct"),
        weighted_count(upper("hcc_gap_status") == "CLOSED", "copies").alias(
            "total_closed"
        ),
    )


def suspects_by_source(records: DataFrame) -> DataFrame:
    """Count suspected gaps per attributed source, highest count first."""
    return (
        records.where(col("hcc_gap_type") == SUSPECTED)
        .groupBy("source_bucket")
        .agg(F.sum("copies").alias("suspect_count"))
        .orderBy(desc("suspect_count"))
    )


def scoped_decisions(records: DataFrame) -> DataFrame:
    """Count decisions by market and provider group, overall and for suspected and known gaps."""
    gap_type = col("hcc_gap_type")
    type_scope = when(gap_type == SUSPECTED, "SUSPECTS").when(
        gap_type == KNOWN, "KNOWN"
    )
    scopes = explode(array_compact(array(lit("TOTAL"), type_scope)))
    scoped = _filter_decided(records).withColumn("category_scope", scopes)
    return scoped.groupBy("market", "tin", "category_scope").agg(*_decision_counts())


def join_dismissed_gaps_with_history(
    records: DataFrame, history: DataFrame
) -> DataFrame:
    """Join dismissed known gaps with condition history that may contradict the dismissal."""
    yearly_history = history.drop("aggregated_sources", "aggregated_provider_npi")
    measures = [name for name in yearly_history.columns if name not in CONDITION_KEYS]
    dismissed = records.where(
        (col("decision_category") == DISMISSED) & (col("hcc_gap_type") == KNOWN)
    ).select(
        *CONDITION_KEYS,
        "hcc_gap_type",
        "hcc_gap_status",
        "decision_category",
        "action_reason",
        full_name("user_first_name", "user_last_name").alias("provider_name"),
        col("user_npi").alias("provider_npi"),
        "hcc_path",
        "copies",
    )
    join_keys = {"hcc_code": "code", "hcc_model_version": "version"}
    joined = lookup_join(
        dismissed.withColumns(
            {key: normalize_code(name) for name, key in join_keys.items()}
        ),
        yearly_history.withColumnsRenamed(join_keys),
        ["member_id", *join_keys.values()],
    )
    report = joined.select(*dismissed.columns, *measures).fillna(0, measures)
    return repeat_rows(report, "copies", key="hcc_path").drop("hcc_path")
