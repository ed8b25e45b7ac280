"""Test the reports against hand-computed results on small tables."""

from datetime import date

import pytest

from caremill.plans.gaps import reports
from caremill.plans.organisation import jobs
from caremill.sources.store import TableStore
from tests.support import add_rows, assert_rows_equal, make_df, to_tuples, utc

RESOLVED = "CONDITION_RESOLVED_OR_NOT_PRESENT"
NEXT_VISIT = "WILL_EVALUATE_NEXT_VISIT"
RECORD_SCHEMA = """
    hcc_gap_type string, hcc_gap_status string, source_bucket string, action_reason string,
    decision_category string, copies long
"""
RECORDS = [
    ("Known", "closed", "CLIENT", "ADD", "ACCEPTED", 1),
    ("Known", "Open", "CLIENT", RESOLVED, "DISMISSED", 2),
    ("Suspected", "CLOSED", "VENDOR", NEXT_VISIT, "VALID", 1),
    ("Suspected", None, "VENDOR", None, None, 3),
    ("known", "Open", "CLIENT", "?", "UNCATEGORIZED", 1),
]
ACTION_REASONS = f"ADD, {RESOLVED}, {NEXT_VISIT}"
EXPECTED_GAP_REPORTS = {
    reports.decision_rates: [
        ("North", None, "Known", 1, 0, 2, 33.33, 0.0, 66.67),
        ("North", None, "Suspected", 0, 1, 0, 0.0, 25.0, 0.0),
    ],
    reports.reasons_by_source: [
        ("CLIENT", "Known", 2, 2, 0, 0, 0, 0, 0, 0, 1, 1, 0),
        ("CLIENT", "known", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("VENDOR", "Suspected", 0, 0, 0, 0, 1, 0, 0, 1, 0, 0, 0),
    ],
    reports.by_condition: [(" h1", "Asthma", 8, f"?, {ACTION_REASONS}", 1, 1, 2)],
    reports.gap_mix: [("North", None, 4, 50.0, 3, 37.5, 2)],
    reports.suspects_by_source: [("VENDOR", 4)],
    reports.scoped_decisions: [
        ("North", None, "TOTAL", 1, 1, 2),
        ("North", None, "KNOWN", 1, 0, 2),
        ("North", None, "SUSPECTS", 0, 1, 0),
    ],
    reports.provider_scorecard: [("Al Ng", "N", 4, ACTION_REASONS, 1, 1, 2)],
}

UPLOADS = {
    "employees/a": "1,Al,A,1,2022-01-01,10\n1,Al,A,2,2023-01-01,20\n2,Bo,B,1,2024-01-01,30",
    "employees/b": ",Cy,C,3,2025-01-01,40\n4,Di,D,9,2020-01-01,50",
    "departments/a": "1,Sales,India,600000\n2,Sales,India,600000\n3,DevOps,Indiana,\n4,Law,India,5",
    "projects/a": "1,Apex,1\n1,Apex,1\n2,Bolt,3",
}
EXPECTED_ORGANISATION_REPORTS = {
    "departments_filter": [
        (1, "Sales", "India", 600_000),
        (2, "Sales", "India", 600_000),
        (4, "Law", "India", 5),
    ],
    "recent_hires_page": [
        (3, 1, "Al", "A", 2, date(2023, 1, 1), 20.0),
        (4, 1, "Al", "A", 1, date(2022, 1, 1), 10.0),
    ],
    "department_headcount": [(1, 2), (2, 1), (3, 0), (9, 1)],
    "multi_project_departments": [(1, 2)],
    "high_budget_employees": [(1, "Al", "A"), (1, "Al", "A"), (2, "Bo", "B")],
    "location_budget_summary": [
        ("India", 1_800_000, 600_000.0, 3),
        ("Indiana", None, None, 0),
    ],
    "department_staffing": [("Sales", 600_000, 2, 1), ("Law", 5, 0, 0)],
}


@pytest.fixture(scope="module")
def records(spark):
    return make_df(spark, RECORD_SCHEMA, RECORDS).selectExpr(
        "*",
        *("'North' market", "string(NULL) tin", "'M' member_id", "'path' hcc_path"),
        *("' h1' hcc_code", "'Asthma' hcc_description", "'28' hcc_model_version"),
        *("'Al' user_first_name", "'Ng' user_last_name", "'N' user_npi"),
    )


@pytest.mark.parametrize("report", EXPECTED_GAP_REPORTS)
def test_gap_report(records, report):
    assert_rows_equal(report(records), EXPECTED_GAP_REPORTS[report])


def test_joins_each_dismissed_known_gap_with_history(spark, records):
    schema = "member_id string, hcc_code string, hcc_model_version string, visits long"
    history_df = make_df(spark, schema, [("M", "H1", "28", 7), ("M", "H1", "24", 9)])
    expected = (
        "M",
        " h1",
        "28",
        "Known",
        "Open",
        "DISMISSED",
        RESOLVED,
        "Al Ng",
        "N",
        7,
    )
    assert_rows_equal(
        reports.join_dismissed_gaps_with_history(records, history_df), [expected] * 2
    )


def test_organisation_reports_combine_loads_from_two_source_directories(
    spark, tmp_path
):
    output_dir = str(tmp_path / "two_loads")
    for i, (name, lines) in enumerate(UPLOADS.items()):
        add_rows(
            tmp_path / f"{i % 2}",
            "inbox_files",
            [(i, name, utc(2026, 1, 1), f"header\n{lines}")],
        )
    for subdir in "01":
        jobs.org_reports_refresh(spark, str(tmp_path / subdir), output_dir)
    counts_df = jobs.org_reports_refresh(spark, "", output_dir, load=False)
    assert (
        dict(to_tuples(counts_df)).items()
        >= {"employees": 5, "employee_project_pairs": 5}.items()
    )
    for name, expected in EXPECTED_ORGANISATION_REPORTS.items():
        assert_rows_equal(TableStore(spark, output_dir).read(name), expected)
    staffing_df = jobs.department_staffing(spark, "", "Indiana", dataset=output_dir)
    assert_rows_equal(staffing_df, [("DevOps", None, 0, 1)])
