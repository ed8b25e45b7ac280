import json
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from caremill.plans.adhoc.jobs import sql_file_job
from caremill.plans.gaps import (
    evidence,
    jobs,
    merge,
    plain_sql,
    publish,
    records,
    reports,
)
from caremill.plans.gaps.documents import join_gaps_with_feedback
from caremill.plans.gaps.rules import DEFAULT_CONFIG, V1, V2, load_config
from caremill.sources.store import TableStore
from caremill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    with_failing_rows,
    make_df,
    run_sql,
    to_tuples,
    utc,
)

EHR = "Client EHR"
AI = "Vendor AI"
REGISTER = "Regulator"
FEED = "Claim Feed"

# Each case: gap type, diagnoses, feedback as (type, selected codes), expected V1 and V2 sources.
ATTRIBUTION_CASES = [
    ("Known", [], None, "CLIENT", "VENDOR"),
    ("Known", [("A", EHR)], None, "CLIENT", "CLIENT"),
    ("Known", [("A", EHR), ("B", AI)], None, "VENDOR", "VENDOR"),
    (None, [("A", AI), ("B", FEED)], None, "VENDOR", "CLAIMS"),
    ("Known", [("A", FEED), ("B", REGISTER)], None, "CLIENT", "REGULATOR"),
    ("SUSPECT", [("A", REGISTER), ("B", EHR)], None, "CLIENT", "CLIENT"),
    ("Known Suspect", [("A", REGISTER)], None, "CLIENT", "VENDOR"),
    ("Known Suspect", [("A", REGISTER)], (None, ["A"]), "CLIENT", "REGULATOR"),
    ("Known", [("A", AI)], (None, ["A"]), "CLIENT", "VENDOR"),
    ("Known", [("A", AI), ("a ", EHR)], (None, ["\ta"]), "VENDOR", "VENDOR"),
    ("Unknown", [("A", EHR), ("B", REGISTER)], ("Known", ["A"]), "CLIENT", "CLIENT"),
    ("Known", [("B", REGISTER)], ("known", ["A"]), "VENDOR", "REGULATOR"),
    ("Known", [("B", REGISTER)], ("Suspected", []), "CLIENT", "VENDOR"),
    ("Suspected", [("A", EHR)], (None, ["A", "A", None]), "CLIENT", "CLIENT"),
    ("Suspected", [("A", EHR)], (None, ["A", "B"]), "VENDOR", "VENDOR"),
    ("Suspected", [("A", FEED), ("B", EHR)], (None, ["A"]), "CLIENT", "VENDOR"),
    ("Recapture", [("A", EHR), ("B", FEED)], (None, ["A"]), "CLIENT", "CLAIMS"),
]


def test_attribution_for_each_branch_of_both_rule_sets(spark):
    gaps = []
    diagnoses = []
    feedback = []
    expected = []
    for index, (
        gap_type,
        case_diagnoses,
        case_feedback,
        *expected_sources,
    ) in enumerate(ATTRIBUTION_CASES):
        path = f"patients/p/gaps/{index}"
        gaps.append((path, gap_type))
        diagnoses += [
            (f"{path}/dx/{n}", *diagnosis) for n, diagnosis in enumerate(case_diagnoses)
        ]
        if case_feedback:
            feedback.append(
                (f"{path}/feedback/0", None, None, case_feedback[1], case_feedback[0])
            )
        expected.append((path, *expected_sources))
    joined_df = join_gaps_with_feedback(
        make_df(spark, "care_gaps", gaps), make_df(spark, "gap_feedback", feedback)
    )
    evidence_df = evidence.with_evidence(
        joined_df, make_df(spark, "gap_diagnoses", diagnoses)
    )
    v1_df = evidence.apply_rule_set(evidence_df, V1).withColumnRenamed(
        "hcc_level_source", "first"
    )
    assert_rows_equal(
        evidence.apply_rule_set(v1_df, V2).select(
            "hcc_path", "first", "hcc_level_source"
        ),
        expected,
    )


def test_config_overrides_mappings_and_exclusions(spark, odd_dir, tmp_path):
    overrides = {
        "v2": {"source_buckets": {"CLAIMS": ["LAB FEED"]}},
        "excluded_patients": [],
    }
    (tmp_path / "gaps.json").write_text(json.dumps(overrides))
    config = load_config(tmp_path / "gaps.json")

    bucketed_df = jobs.dx_source_buckets(spark, odd_dir, config).where(
        "bucket_v2 != 'OTHER'"
    )
    assert_rows_equal(
        bucketed_df.select("source_name", "bucket_v2").distinct(),
        [("Lab Feed", "CLAIMS")],
    )
    all_patients_sql = plain_sql.REPORT_GAP_MIX.replace("test[1-5]", "nobody")
    assert_matches_sql(
        jobs.report_gap_mix(spark, odd_dir, config), odd_dir, all_patients_sql
    )


def test_member_history_uses_requested_years(spark, odd_dir):
    shifted_sql = plain_sql.MEMBER_HISTORY
    for year in (2023, 2024, 2025):
        shifted_sql = shifted_sql.replace(str(year), str(year - 1))
    assert_matches_sql(
        jobs.member_history(spark, odd_dir, (2022, 2023, 2024)), odd_dir, shifted_sql
    )


def test_incremental_merge_matches_full_recompute_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    assert not jobs.gap_attribution_merge(spark, odd_dir, tmp_path).isEmpty()
    assert jobs.gap_attribution_merge(spark, odd_dir, tmp_path).isEmpty()
    stored_df = TableStore(spark, tmp_path).read("gap_attributions")
    assert_rows_equal(
        stored_df.selectExpr("hcc_path", "feedback_path IS NOT NULL", "source"),
        run_sql(odd_dir, plain_sql.GAP_ATTRIBUTION_V2),
    )


def test_merge_reads_only_affected_buckets(spark, tmp_path, monkeypatch):
    paths = [f"patients/p{n}/gaps/g{n}" for n in range(40)]
    gaps_df = make_df(
        spark, "care_gaps", [{"doc_path": path, "gap_type": "Known"} for path in paths]
    )
    diagnoses_df = make_df(spark, "gap_diagnoses", [])
    store = TableStore(spark, tmp_path)

    def make_feedback(*gap_indexes: int):
        defaults = {"updated_at": utc(2025, 8, 1)}
        rows = [defaults | {"doc_path": f"{paths[n]}/feedback/f"} for n in gap_indexes]
        return make_df(spark, "gap_feedback", rows)

    merge.store_attributions(store, gaps_df, diagnoses_df, make_feedback(), V2)
    with monkeypatch.context() as patch:
        patch.setattr("caremill.sources.store.BUCKET_BYTES", 500)
        merge.merge_feedback(store, diagnoses_df, make_feedback(1, 2), V2)

    scanned_folders, read_rows = set(), store.rows
    monkeypatch.setattr(
        store,
        "rows",
        lambda table: scanned_folders.update(table.folders) or read_rows(table),
    )
    merge.merge_feedback(store, diagnoses_df, make_feedback(3), V2)
    assert (
        len(scanned_folders) == 1 < len(store.tables[merge.ATTRIBUTIONS_TABLE].folders)
    )
    stored_df = TableStore(spark, tmp_path).read(merge.ATTRIBUTIONS_TABLE)
    assert_rows_equal(
        stored_df.selectExpr("hcc_path", "feedback_path IS NOT NULL"),
        [(path, n in (1, 2, 3)) for n, path in enumerate(paths)],
    )


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("published")
    row_counts = dict(to_tuples(jobs.gap_reports_refresh(spark, odd_dir, output_dir)))
    return TableStore(spark, output_dir), row_counts


def test_refresh_publishes_all_tables_matching_reference_sql(published, odd_dir):
    store, row_counts = published
    assert len(row_counts) == 11
    for name, count in row_counts.items():
        table = store.read(name).drop("selected_medical_codes").toArrow()
        assert_matches_sql(table, odd_dir, getattr(plain_sql, name.upper()))
        assert len(table) == count


def test_failed_refresh_leaves_published_tables_unchanged(spark, published, odd_dir):
    store, row_counts = published
    sources = records.RecordSources.read(spark, odd_dir)
    sources_without_gaps = replace(sources, care_gaps=sources.care_gaps.limit(0))
    failing_df = with_failing_rows(read_table(spark, odd_dir, "member_gaps"))
    with pytest.raises(PySparkException):
        publish.publish_reports(store, sources_without_gaps, failing_df, DEFAULT_CONFIG)
    reopened_store = TableStore(spark, store.location)
    assert {
        name: reopened_store.read(name).count() for name in row_counts
    } == row_counts


def test_reports_can_read_record_table_and_are_sorted(published):
    store, _ = published
    records_df = records.from_record_table(store.read("gap_records_v1"))
    scorecard = reports.provider_scorecard(records_df).toArrow()
    assert_rows_equal(scorecard, store.read("report_provider_scorecard"))
    totals = scorecard["total_codes"].to_pylist()
    assert totals == sorted(totals, reverse=True)
    keys = [
        tuple(key or "" for key in row[:3])
        for row in to_tuples(reports.decision_rates(records_df))
    ]
    assert keys == sorted(keys)


def test_reports_without_source_column_do_not_read_diagnoses(spark, odd_dir):
    files = jobs.report_dismissed_history(spark, odd_dir).inputFiles()
    assert not [file for file in files if "gap_diagnoses" in file]


def test_records_are_not_shuffled_after_final_join(
    spark, odd_dir, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    jobs.gap_records_v2(spark, odd_dir)
    (plan,) = written_plans
    assert plan.index("Join") < plan.index("Exchange")


def test_custom_sql_over_records_does_not_materialize_tables(
    spark, odd_dir, written_plans
):
    assert not sql_file_job(spark, odd_dir).isEmpty()
    assert not written_plans
