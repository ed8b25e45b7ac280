"""End-to-end care-gap pipeline that builds and publishes reports from the source tables."""

from pyspark.sql import DataFrame

from caremill.plans.gaps import history, records, reports
from caremill.plans.gaps.rules import GapConfig
from caremill.scratch import materialize
from caremill.sources.store import TableStore

V1_REPORTS = {
    "report_decision_rates": reports.decision_rates,
    "report_reasons_by_source": reports.reasons_by_source,
    "report_by_condition": reports.by_condition,
    "report_gap_mix": reports.gap_mix,
    "report_suspects_by_source": reports.suspects_by_source,
    "report_scoped_decisions": reports.scoped_decisions,
    "report_provider_scorecard": reports.provider_scorecard,
}


def publish_reports(
    store: TableStore,
    sources: records.RecordSources,
    member_gaps: DataFrame,
    config: GapConfig,
) -> list[str]:
    """Atomically replace the record, history and report tables, and return their names.

    The joins run once for both rule sets. Readers see either all new tables or all old ones.
    """
    joined = records.build_enriched_evidence(
        sources, config.excluded_patients, spelled_out=True
    )
    enriched = materialize(joined)
    v1_records, v2_records = (
        records.build_attributed_records(enriched, rules)
        for rules in (config.v1, config.v2)
    )
    encounters = history.flatten_encounters(member_gaps, config.years)
    with store.transaction() as txn:
        written = txn.replace_all(
            {
                "gap_records_v1": records.build_record_table(enriched, config.v1),
                "gap_records_v2": records.build_record_table(enriched, config.v2),
                "member_history": history.build_yearly_history(
                    encounters, config.years
                ),
                **{
                    name: build_report(v1_records)
                    for name, build_report in V1_REPORTS.items()
                },
            }
        )
        dismissed = reports.join_dismissed_gaps_with_history(
            v2_records, written["member_history"]
        )
        txn.replace("report_dismissed_history", dismissed)
    return [*written, "report_dismissed_history"]
