"""Check each job's output against the reference SQL query of the same name, where one exists."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from caremill.cli import JOBS
from tests.support import assert_matches_sql, physical_plan, get_reference_sql

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def runs(request, spark, odd_dir):
    """Run the selected jobs and return futures of their physical plans and output rows.

    The jobs are small enough to run concurrently. Each job's plans cover all of its
    intermediate writes as well as its final result.
    """
    plans: ContextVar[list[str]] = ContextVar("plans")
    original_writer = DataFrame.write.fget

    def recording_writer(df: DataFrame):
        plans.get([]).append(physical_plan(df))
        return original_writer(df)

    def run_job(name: str, data_dir: str) -> tuple:
        plans.set(write_plans := [])
        result_df = JOBS[name](spark, data_dir)
        return "".join([*write_plans, physical_plan(result_df)]), result_df.toArrow()

    data_dirs = {"odd_dir": odd_dir}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample_dir"] = request.getfixturevalue("sample_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrame, "write", property(recording_writer))
        return {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], data_dirs[case["tables"]]
            )
            for case in cases
            if case["tables"] in data_dirs
        }


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_job_matches_reference_sql(request, runs, name, tables):
    data_dir = request.getfixturevalue(tables)
    plan, actual = runs[name, tables].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(actual, data_dir, get_reference_sql(name))


@pytest.mark.parametrize(
    "name, pushed_down, unread",
    [
        ("member_encounters", "In(service_year, [2023,2024,2025])", "Exchange"),
        ("patient_search", "EqualTo(member_id,M000000007)", "date_of_birth"),
        (
            "department_headcount",
            "StringStartsWith(file_name,employees/)",
            "arrived_at",
        ),
        ("gap_claim_support", "IsNotNull(member_id)", "hcc_details"),
        ("sql_file_job", "EqualTo(yos,2025)", "date_of_birth"),
    ],
)
def test_scans_push_down_filters_and_prune_columns(
    spark, sample_dir, settings, name, pushed_down, unread
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = physical_plan(JOBS[name](spark, sample_dir))
    assert pushed_down in plan
    assert unread not in plan


def test_uploads_are_split_and_parsed_once(spark, sample_dir):
    for name in (
        "departments_filter",
        "upload_schema_detect",
        "students_dropped_lines",
    ):
        assert (
            physical_plan(JOBS[name](spark, sample_dir)).count("split(replace(content")
            == 1
        )
