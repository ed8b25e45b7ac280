import json
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from caremill.plans.patients import changes, jobs, plain_sql, replay, validation
from caremill.sources.store import TableStore
from caremill.sources.tables import read_table
from tests import brute_force
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    with_failing_rows,
    make_df,
    physical_plan,
    read_source_table,
    to_tuples,
    utc,
)

# Synthetic patient record.
NEW_PATIENT = {
    "member_id": "M1",
    "first_name": "",
    "last_name": "Lee",
    "date_of_birth": "1950-01-02",
    "blood_group": "O+",
    "icd_codes": ["XA01"],
    "patient_details": {"contact": {"days": [1, None]}},
    "billed_amount": 12.5,
}


def make_patient_requests(spark, *requests):
    rows = [
        (i, utc(2025, 1, 1), op, path, json.dumps(body))
        for i, (op, path, body) in enumerate(requests)
    ]
    return make_df(spark, "patient_requests", rows)


def test_validation_reports_all_missing_or_mistyped_fields(spark):
    cases = [
        ("create", None, NEW_PATIENT | {"billed_amount": "7.25", "extra": None}, None),
        (
            "create",
            None,
            NEW_PATIENT | {"member_id": 4, "icd_codes": [None]},
            "icd_codes,member_id",
        ),
        ("create", None, NEW_PATIENT | {"patient_details": "{}"}, "patient_details"),
        (
            "report",
            None,
            {"Name": "a", "report_link": "", "member_id": ""},
            "doc_path,name",
        ),
        ("report", None, [], "body"),
        ("patch", "", {}, None),
        (
            "patch",
            "p",
            {"last_name": None, "billed_amount": True},
            "billed_amount,last_name",
        ),
    ]
    validated_df = validation.validate_requests(
        make_patient_requests(spark, *(case[:3] for case in cases))
    )
    assert_rows_equal(
        validated_df.select("request_id", "errors"),
        [(i, case[3]) for i, case in enumerate(cases)],
    )


def test_bulk_insert_is_idempotent_and_assigns_unique_keys(spark, data_dir, tmp_path):
    jobs.patient_bulk_insert(spark, data_dir, tmp_path)
    documents = jobs.patient_bulk_insert(spark, data_dir, tmp_path).toArrow()
    assert_matches_sql(
        documents.drop("doc_path"), data_dir, plain_sql.PATIENTS_AFTER_CREATES
    )
    paths = documents["doc_path"].to_pylist()
    assert len(set(paths)) == len(paths)
    assert all(path.startswith("patients/") and path.count("/") == 1 for path in paths)


def test_apply_requests_preserves_fields_and_reports_and_quarantines_invalid_requests(
    spark, tmp_path
):
    patients_df = make_df(spark, "patients", [("patients/a",)])
    store = changes.initialize_collection(TableStore(spark, tmp_path), patients_df)
    requests_df = make_patient_requests(
        spark,
        ("create", None, NEW_PATIENT),
        (
            "report",
            "patients/a",
            {"name": "scan", "report_link": "link", "member_id": "M1"},
        ),
        ("delete", "patients/a", None),
        ("patch", "patients/b", {"first_name": "Bo"}),
        ("patch", "patients/a", {"first_name": 1}),
    )
    with store.transaction() as txn:
        changes.apply_requests(txn, requests_df)

    (stored,) = store.read(changes.PATIENTS).select(*NEW_PATIENT).toArrow().to_pylist()
    assert (
        stored | {"patient_details": json.loads(stored["patient_details"])}
        == NEW_PATIENT
    )
    assert_rows_equal(
        store.read(changes.REPORTS).select("parent_path"), [("patients/a",)]
    )
    assert_rows_equal(
        store.read(changes.REJECTED).select("body", "errors"),
        [('{"first_name": "Bo"}', "no_document"), ('{"first_name": 1}', "first_name")],
    )


def test_failed_transaction_leaves_documents_unchanged(spark, odd_dir, tmp_path):
    patients_df = read_table(spark, odd_dir, "patients")
    store = changes.initialize_collection(TableStore(spark, tmp_path), patients_df)
    with pytest.raises(PySparkException), store.transaction() as txn:
        changes.apply_requests(
            txn, read_table(spark, odd_dir, "patient_requests"), ("delete",)
        )
        txn.replace("more", with_failing_rows(spark.range(1)))
    assert_rows_equal(
        TableStore(spark, tmp_path).read(changes.PATIENTS).select(patients_df.columns),
        patients_df,
    )


def test_null_search_term_disables_only_its_own_predicate(spark, odd_dir):
    member_matches_df = jobs.patient_search(spark, odd_dir, "O+", None, "M000000000")
    assert set(to_tuples(member_matches_df.select("member_id"))) == {("M000000000",)}
    assert jobs.patient_search(spark, odd_dir, None, None, None).isEmpty()


def test_cursor_pagination_matches_page_export(spark, odd_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    fetched_rows = []
    cursor = "patients/unknown"
    has_more = True
    while has_more:
        page_df = jobs.patient_next_page(spark, odd_dir, cursor, page_size=9)
        assert bool(fetched_rows) == (
            "LessThanOrEqual(member_id," in physical_plan(page_df)
        )
        page = to_tuples(
            page_df.select(
                "position", "doc_path", "member_id", "next_cursor", "has_more"
            )
        )
        page_number = len(fetched_rows) // 9 + 1
        fetched_rows += [
            (path, member_id, page_number, position, *rest)
            for position, path, member_id, *rest in page
        ]
        cursor, has_more = page[0][-2:] if page else (None, False)
    assert_rows_equal(
        jobs.patient_page_export(spark, odd_dir, page_size=9), fetched_rows
    )


def test_identity_groups_match_brute_force_pairwise_linkage(spark, data_dir):
    patients = {
        row["doc_path"]: row
        for row in read_source_table(data_dir, "patients").to_pylist()
    }
    member_ids = {path: row["member_id"] for path, row in patients.items()}
    match_keys = {
        path: [
            (row[column] or "").strip().lower()
            for column in ("first_name", "last_name", "date_of_birth")
        ]
        for path, row in patients.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(patients, 2)
        if member_ids[a] == member_ids[b] is not None
        or (match_keys[a] == match_keys[b] and all(match_keys[a]))
    ]
    expected = [
        (
            path,
            min(group),
            len(group),
            len({member_ids[other] for other in group} - {None}),
        )
        for path, group in brute_force.groups(patients, edges).items()
    ]
    assert_rows_equal(jobs.patient_identity_groups(spark, data_dir), expected)


def test_patient_details_json_is_preserved_verbatim(spark):
    other_fields = json.dumps(
        {k: v for k, v in NEW_PATIENT.items() if k != "patient_details"}
    )[1:]
    details = ['{"z":1.10,"a":1e400}', '{"a": [{"b": 1, "b": "}"}],\n "a": 2}', "{}"]
    nested_details = '"extra": {"patient_details": {"no": 1}}'
    rows = [
        (
            i,
            None,
            "create",
            None,
            f'{{{nested_details}, "patient_details" : {raw_json} , {other_fields}',
        )
        for i, raw_json in enumerate([*details, "[{}]"])
    ]
    validated_df = validation.validate_requests(
        make_df(spark, "patient_requests", rows)
    )
    expected = [*((raw_json, None) for raw_json in details), (None, "patient_details")]
    assert_rows_equal(validated_df.select("patient_details", "errors"), expected)


def test_search_reflects_insert_and_delete(spark, tmp_path):
    store = changes.initialize_collection(
        TableStore(spark, tmp_path), make_df(spark, "patients", [])
    )

    def apply_and_search(request: tuple) -> list[tuple]:
        with store.transaction() as txn:
            changes.apply_requests(
                txn, make_patient_requests(spark, request), request[:1]
            )
        return to_tuples(
            jobs.patient_search(spark, "", member_id="M1", collection=store.location)
        )

    ((path, *_),) = apply_and_search(("create", None, NEW_PATIENT))
    assert apply_and_search(("delete", path, None)) == []


@pytest.mark.parametrize("moments_per_chunk", [2, 1000])
def test_log_replay_reads_reflect_preceding_writes(
    spark, tmp_path, monkeypatch, moments_per_chunk
):
    monkeypatch.setattr(replay, "MOMENTS_PER_CHUNK", moments_per_chunk)
    common_fields = {"blood_group": "O+", "icd_codes": ["XA01"], "billed_amount": 1.0}
    add_rows(
        tmp_path,
        "patients",
        [common_fields | {"doc_path": p, "member_id": f"M{p}"} for p in "abc"],
    )
    search_request = (
        "search",
        None,
        {"blood_group": "O+", "icd_code": "XA01", "member_id": "M1"},
    )
    request_log = [
        (search_request, (0, None, None)),
        (("patch", "b", {"billed_amount": 10_000}), None),
        (search_request, (1, "b", None)),
        (("create", None, NEW_PATIENT | {"billed_amount": 20_000}), None),
        (search_request, (2, "b", None)),
        (("patch", "b", {"blood_group": "A-"}), None),
        (("patch", "b", {"blood_group": "O+", "last_name": 1}), None),
        (search_request, (1, "request:3", None)),
        (("patch", "b", {"blood_group": "O+"}), None),
        (search_request, (2, "b", None)),
        (("list", "b", None), (2, "a", "a,request:3")),
        (("delete", "b", None), None),
        (("patch", "b", {"blood_group": "O+"}), None),
        (search_request, (1, "request:3", None)),
        (("list", "b", None), (2, "c", "c,a")),
    ]
    add_rows(
        tmp_path,
        "patient_requests",
        make_patient_requests(
            spark, *(request for request, _ in request_log)
        ).toArrow(),
    )
    responses_df = jobs.patient_log_replay(
        spark, str(tmp_path), str(tmp_path / "out"), page_size=2
    )
    assert_rows_equal(
        responses_df,
        [
            (i, request[0], *response)
            for i, (request, response) in enumerate(request_log)
            if response
        ],
    )
    stored_df = TableStore(spark, tmp_path / "out").read(changes.PATIENTS)
    assert_rows_equal(stored_df.select("origin"), [("a",), ("c",), ("request:3",)])
