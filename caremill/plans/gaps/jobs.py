"""Care gap jobs. Jobs that write take an ``output`` location, by default a new shared directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from caremill.plans.gaps import (
    audits,
    candidates,
    documents,
    evidence,
    history,
    membership,
    merge,
    publish,
    records,
    reports,
)
from caremill.plans.gaps.records import RecordSources
from caremill.plans.gaps.rules import DEFAULT_CONFIG, GapConfig, RuleSet
from caremill.sources.store import TableStore
from caremill.sources.tables import read_table, read_tables

GAP_TABLES = ("care_gaps", "gap_diagnoses", "gap_feedback")


def _load_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps, diagnoses, feedback = read_tables(spark, data_dir, *GAP_TABLES)
    return evidence.with_evidence(
        documents.join_gaps_with_feedback(gaps, feedback), diagnoses
    )


def _load_attribution(spark: SparkSession, data_dir: str, rules: RuleSet) -> DataFrame:
    attributed = evidence.apply_rule_set(_load_evidence(spark, data_dir), rules)
    return attributed.select("hcc_path", "has_feedback", "hcc_level_source")


def _load_decision_records(
    spark: SparkSession, data_dir: str, config: GapConfig, rules: RuleSet
) -> DataFrame:
    sources = RecordSources.read(spark, data_dir)
    return records.build_decision_records(sources, rules, config.excluded_patients)


def _load_attributed_records(
    spark: SparkSession, data_dir: str, config: GapConfig, rules: RuleSet
) -> DataFrame:
    sources = RecordSources.read(spark, data_dir)
    enriched = records.build_enriched_evidence(sources, config.excluded_patients)
    return records.build_attributed_records(enriched, rules)


def _write_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    config: GapConfig,
    rules: RuleSet,
) -> DataFrame:
    sources = RecordSources.read(spark, data_dir)
    enriched = records.build_enriched_evidence(
        sources, config.excluded_patients, spelled_out=True
    )
    table = records.build_record_table(enriched, rules)
    written = TableStore(spark, output).replace(f"gap_records_{rules.name}", table)
    return written.drop("selected_medical_codes")


def dx_source_buckets(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each diagnosis with its keys, normalized code and bucket under both rule sets."""
    diagnoses = read_table(spark, data_dir, "gap_diagnoses")
    return documents.with_source_buckets(diagnoses, [config.v1, config.v2])


def latest_feedback(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each gap's latest provider feedback and its decision category under both rule sets."""
    latest = documents.get_latest_feedback(read_table(spark, data_dir, "gap_feedback"))
    return documents.with_decision_categories(latest, [config.v1, config.v2])


def provider_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responsible provider and provider group for each member and year."""
    tables = read_tables(spark, data_dir, "member_providers", "providers")
    return membership.attribute_providers(*tables)


def gap_evidence(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the counts, source flags and audit string that support each gap's attribution."""
    flagged = evidence.apply_rule_set(_load_evidence(spark, data_dir), config.v2)
    return flagged.select("hcc_path", *evidence.EVIDENCE_COLUMNS)


def gap_attribution_v1(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute each gap to the client or the vendor."""
    return _load_attribution(spark, data_dir, config.v1)


def gap_attribution_v2(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute each gap to the regulator, claims, the vendor or the client."""
    return _load_attribution(spark, data_dir, config.v2)


def gap_rule_shift(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count gaps by source and decision under the v1 and v2 rule sets, to show what changes."""
    return evidence.compare_rule_sets(
        _load_evidence(spark, data_dir), [config.v1, config.v2]
    )


def gap_records_v1(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: GapConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the wide reporting table using the v1 rule set."""
    return _write_records(spark, data_dir, output, config, config.v1)


def gap_records_v2(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: GapConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the wide reporting table using the v2 rule set, including the evidence columns."""
    return _write_records(spark, data_dir, output, config, config.v2)


def gap_attribution_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = datetime(2025, 7, 1, tzinfo=UTC),
    config: GapConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge recent feedback into the stored attributions and return the gaps that changed.

    Recent means updated at or after ``since``. The first run backfills the table from earlier
    feedback.
    """
    gaps, diagnoses, feedback = read_tables(spark, data_dir, *GAP_TABLES)
    is_recent = col("updated_at") >= since
    store = TableStore(spark, output)
    if merge.ATTRIBUTIONS_TABLE not in store:
        earlier_feedback = feedback.where(isnull("updated_at") | ~is_recent)
        merge.store_attributions(store, gaps, diagnoses, earlier_feedback, config.v2)
    return merge.merge_feedback(store, diagnoses, feedback.where(is_recent), config.v2)


def member_encounters(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = DEFAULT_CONFIG.years
) -> DataFrame:
    """List the encounters in members' condition history, each with one code and one provider."""
    return history.flatten_encounters(read_table(spark, data_dir, "member_gaps"), years)


def member_history(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = DEFAULT_CONFIG.years
) -> DataFrame:
    """Return yearly encounter counts, sources and providers for each member and condition."""
    return history.build_yearly_history(
        member_encounters(spark, data_dir, years), years
    )


def condition_recapture_rates(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = DEFAULT_CONFIG.years
) -> DataFrame:
    """Compute the rate at which each condition is documented again in the following year."""
    return history.compute_recapture_rates(
        member_history(spark, data_dir, years), years
    )


def unmatched_selected_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the provider-selected codes that match none of the gap's diagnoses from any source."""
    return audits.find_unsupported_codes(*read_tables(spark, data_dir, *GAP_TABLES))


def gap_hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned documents, which cannot be traced to both a gap and a patient."""
    return audits.find_orphaned_documents(
        *read_tables(spark, data_dir, *GAP_TABLES, "patients")
    )


def gap_claim_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the member's supporting claims for each gap diagnosis code in the year of service."""
    tables = read_tables(
        spark, data_dir, "care_gaps", "gap_diagnoses", "patients", "claims"
    )
    return audits.count_supporting_claims(*tables)


def claim_gap_candidates(
    spark: SparkSession,
    data_dir: str,
    current_year: int = 2025,
    earlier_years: tuple[int, ...] = (2023, 2024),
) -> DataFrame:
    """Find conditions billed in earlier years but not this one, and flag those covered by a gap."""
    tables = read_tables(spark, data_dir, "claims", "patients", "care_gaps")
    return candidates.find_lapsed_conditions(*tables, current_year, earlier_years)


def report_decision_rates(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare how often provider groups accept, validate and dismiss gaps in each market."""
    return reports.decision_rates(
        _load_decision_records(spark, data_dir, config, config.v1)
    )


def report_reasons_by_source(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down providers' reasons for accepting or dismissing gaps by source."""
    return reports.reasons_by_source(
        _load_attributed_records(spark, data_dir, config, config.v1)
    )


def report_by_condition(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank conditions by gap count, with a breakdown of decisions."""
    return reports.by_condition(
        _load_decision_records(spark, data_dir, config, config.v1)
    )


def report_gap_mix(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break each provider group's workload down into suspected, known and closed gaps."""
    sources = RecordSources.read(spark, data_dir)
    return reports.gap_mix(
        records.build_enriched_gaps(sources, config.excluded_patients)
    )


def report_suspects_by_source(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank sources by the number of suspected gaps attributed to them."""
    return reports.suspects_by_source(
        _load_attributed_records(spark, data_dir, config, config.v1)
    )


def report_scoped_decisions(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each provider group's decisions overall, on suspected gaps and on known gaps."""
    return reports.scoped_decisions(
        _load_decision_records(spark, data_dir, config, config.v1)
    )


def report_provider_scorecard(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank providers by the number of gaps they decided, with a breakdown of decisions."""
    return reports.provider_scorecard(
        _load_decision_records(spark, data_dir, config, config.v1)
    )


def report_dismissed_history(
    spark: SparkSession, data_dir: str, config: GapConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each dismissed known gap to the member's encounter history for that condition."""
    decisions = _load_decision_records(spark, data_dir, config, config.v2)
    return reports.join_dismissed_gaps_with_history(
        decisions, member_history(spark, data_dir, config.years)
    )


def gap_reports_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: GapConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the records, the history and all eight reports together, and return row counts."""
    store = TableStore(spark, output)
    member_gaps = read_table(spark, data_dir, "member_gaps")
    table_names = publish.publish_reports(
        store, RecordSources.read(spark, data_dir), member_gaps, config
    )
    return store.row_counts(table_names)
