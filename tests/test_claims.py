import json
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from caremill.plans.adhoc.jobs import sql_file_job
from caremill.plans.claims import estimates, jobs, plain_sql
from caremill.sources.catalog import Dataset
from caremill.sources.schemas import CLAIMS
from caremill.sources.store import TableStore
from caremill.sources.tables import read_table
from tests.brute_force import parse_json_objects
from tests.support import (
    add_rows,
    assert_rows_equal,
    run_sql,
    read_source_table,
    to_tuples,
    utc,
)


def test_jsonl_conversion_preserves_objects_and_reports_rejected_files(
    spark, data_dir, tmp_path
):
    uploads = to_tuples(read_source_table(data_dir, "inbox_files"))
    claims_by_file = {
        n: parse_json_objects(text)
        for n, name, _, text in uploads
        if name.startswith("claims_json/")
    }
    expected = {
        (file_id, position): (claim.get("claim_id"), len(claim), claim)
        for file_id, claims in claims_by_file.items()
        for position, claim in enumerate(claims or [], 1)
    }
    rows = to_tuples(jobs.claims_json_to_jsonl(spark, data_dir, str(tmp_path)))
    assert len(rows) == len(expected)
    assert {row[:2]: (*row[2:4], json.loads(row[4])) for row in rows} == expected

    assert_rows_equal(spark.read.text(f"{tmp_path}/jsonl"), [row[4:] for row in rows])
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_files").select("file_id")
    assert_rows_equal(
        rejected_df,
        [(file_id,) for file_id, claims in claims_by_file.items() if claims is None],
    )


def test_json_export_round_trips(spark, data_dir, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    claims_df = read_table(spark, data_dir, "claims")
    export_dir = str(tmp_path / "export")
    exported_df = jobs.claims_json_export(spark, data_dir, export_dir)
    for claim_id, service_date, field_count, line in to_tuples(exported_df):
        claim = json.loads(line)
        assert list(claim) == claims_df.columns and field_count == len(claim)
        assert (claim["claim_id"], claim["service_start_date"]) == (
            claim_id,
            service_date,
        )
    assert_rows_equal(spark.read.json(export_dir, CLAIMS, mode="FAILFAST"), claims_df)


def test_jsonl_load_preserves_all_fields_and_is_idempotent(spark, odd_dir, tmp_path):
    lines = [line for *_, line in to_tuples(jobs.claims_json_export(spark, odd_dir))]
    # The second upload is intentionally invalid.
    contents = [
        "\r\n".join(lines),
        f'{lines[0]}\n\n{{"icd_details": [{{"is_deleted": "maybe"}}]}}',
    ]
    uploads = [
        (n, "claims_jsonl/a", utc(2026, 1, 1), text) for n, text in enumerate(contents)
    ]
    add_rows(tmp_path, "inbox_files", uploads)
    for _ in range(2):
        jobs.claims_jsonl_load(spark, tmp_path, tmp_path / "loaded_claims")

    dataset = Dataset(spark, tmp_path / "loaded_claims")
    assert_rows_equal(
        dataset.read("claims").drop("file_id"), read_table(spark, odd_dir, "claims")
    )
    reason = "line 3: a value does not fit its field's type"
    assert_rows_equal(dataset.read("rejected_files"), [(1, "claims_jsonl/a", reason)])


def test_deletes_are_cumulative_and_preserve_all_columns(spark, odd_dir, tmp_path):
    for member_id in ("M000000000", "M000000000"):
        remaining_df = jobs.claims_delete_where(spark, odd_dir, tmp_path, member_id)
        assert_rows_equal(remaining_df, run_sql(odd_dir, plain_sql.CLAIMS_DELETE_WHERE))
    jobs.claims_delete_where(spark, odd_dir, tmp_path, "M1")
    is_retained = "member_id IS NULL OR member_id NOT IN ('M000000000', 'M1')"
    claims_df = read_table(spark, odd_dir, "claims")
    assert_rows_equal(
        TableStore(spark, tmp_path).read("claims"), claims_df.where(is_retained)
    )


def test_preview_returns_subset_of_source_rows(spark, data_dir):
    preview_counts = Counter(to_tuples(jobs.claims_preview(spark, data_dir)))
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        to_tuples(read_source_table(data_dir, "claims").select(jobs.SUMMARY_COLUMNS))
    )


def test_panel_estimates_are_close_to_exact_counts(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT npi, coalesce(service_year::VARCHAR, 'ALL'), count(DISTINCT member_id)
        FROM (SELECT member_id, service_year, unnest(rendering_provider_npi) AS npi FROM claims)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY npi, ROLLUP (service_year)
        """,
    )
    counts = {row[:2]: row[2] for row in to_tuples(exact)}
    estimated = to_tuples(jobs.provider_panel_estimates(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(counts)
    assert all(
        abs(row[2] - counts[row[:2]]) <= max(2, 0.05 * counts[row[:2]])
        for row in estimated
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    claims_df = spark.range(400_000).selectExpr(
        "string(id DIV 2) AS member_id",
        "2023 + id % 2 AS service_year",
        "array('1') rendering_provider_npi",
    )
    assert all(
        abs(panel_size - 200_000) < 6000
        for *_, panel_size in to_tuples(estimates.estimate_panel_sizes(claims_df))
    )


def test_quantiles_are_actual_payments_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT claim_category, service_year, list(paid_amount ORDER BY paid_amount)
        FROM claims WHERE allowable AND NOT isnan(paid_amount) GROUP BY ALL
        """,
    )
    payments_by_group = {row[:2]: row[2] for row in to_tuples(exact)}
    for category, year, size, *values in to_tuples(
        jobs.claim_payment_quantiles(spark, data_dir)
    ):
        payments = payments_by_group.pop((category, year))
        assert size == len(payments)
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            min_rank = bisect_left(payments, value) + 1
            max_rank = bisect_right(payments, value)
            tolerance = size / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )
    assert not payments_by_group


def make_uploads(prefix: str, *contents: str, first_id: int = 0) -> list[tuple]:
    return [
        (n, f"{prefix}/a", utc(2026, 1, 1), text)
        for n, text in enumerate(contents, first_id)
    ]


def test_jsonl_load_rejects_files_with_type_mismatches(spark, tmp_path):
    # Synthetic fields whose values intentionally do not match the schema.
    invalid_fields = [
        '"last_updated_at":"12:30"',
        '"last_updated_at":12345',
        '"last_updated_at":"2025-02-30T10:00:00Z"',
        '"service_start_date":"2025-1-2"',
        '"claim_id":{"x":1}',
        '"claim_id":{"x":1,"x":2}',
        '"claim_id":7',
        '"member_id":[1,2]',
        '"rendering_provider_npi":[["1"]]',
        '"icd_details":[{"hcc_details":[{"hcc_code":true}]}]',
        '"icd_details":{}',
        '"service_year":2025.0',
        '"paid_amount":"1.5"',
    ]
    valid_fields = '"claim_id":"C","member_id":null,"last_updated_at":"2025-01-02T03:04:05+01:00","x":{}'
    lines = [f"{{{field}}}" for field in [valid_fields, *invalid_fields]]
    add_rows(tmp_path, "inbox_files", make_uploads("claims_jsonl", *lines))
    expected = (0, "C", None, None, None, utc(2025, 1, 2, 2, 4, 5), None, None)
    assert_rows_equal(jobs.claims_jsonl_load(spark, str(tmp_path)), [expected])


def test_declared_schema_load_from_directory_is_idempotent(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good").write_text(
        '{"name": "a", "tags": {"k": ["2024-02-29"]}, "Name": 1}'
    )
    (tmp_path / "in" / "own id").write_text('{"file_id": 1.5}')
    (tmp_path / "in" / "quoted").write_text('{"file_id": "1.5"}')
    (tmp_path / "in" / "bad").write_text('{"name": "b"}\n{"tags": {"k": [20240229]}}')
    paths = str(tmp_path / "any_schema"), str(tmp_path / "in")
    for _ in range(2):
        schema = "name string, tags map<string, array<date>>, file_id decimal(3, 1)"
        loaded_df = jobs.declared_schema_load(spark, "", *paths, schema, "things")
    actual_df = loaded_df.selectExpr("name", "tags.k", "double(file_id)")
    assert_rows_equal(actual_df, [("a", [date(2024, 2, 29)], None), (None, None, 1.5)])
    rejected_df = spark.sql("SELECT file_name FROM any_schema.things_rejected_files")
    assert_rows_equal(rejected_df, [("bad",), ("quoted",)])


def test_sql_file_job_binds_dates_and_appends_only_successful_runs(
    spark, tmp_path, caplog
):
    sql_file = tmp_path / "mine.sql"
    output_dir = str(tmp_path / "appended")
    sql_file.write_text("SELECT :day + 1 AS day, :name AS name, 10 DIV :n AS share")

    def run_job(divisor: int):
        parameters = json.dumps(
            {"day": {"date": "2024-02-28"}, "name": "'; --", "n": divisor}
        )
        return sql_file_job(spark, "", str(sql_file), parameters, "log", output_dir)

    run_job(1)
    with pytest.raises(PySparkException):
        run_job(0)
    assert "appended nothing" in caplog.text
    assert_rows_equal(
        run_job(2), [(date(2024, 2, 29), "'; --", share) for share in (10, 5)]
    )
