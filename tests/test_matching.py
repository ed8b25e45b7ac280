import json
from datetime import date, timedelta
from itertools import product
from random import Random

import pytest
from caremill.plans.matching import (
    assignment,
    request,
)
from caremill.sources.tables import read_tables
from tests import brute_force
from tests.support import add_rows, assert_rows_equal, make_df

DAY = date(2024, 2, 1)


def claim(claim_id, day_offset, npis=(), provider_name=None, member="M", state=None):
    return {
        "claim_id": claim_id,
        "member_id": member,
        "service_start_date": DAY + timedelta(day_offset),
        "rendering_provider_npi": list(npis),
        "rendering_provider_name": provider_name,
        "member_state": state,
    }


# Each case: claims as (ID, day offset, NPIs, provider name), expected claim ID, expected status.
BEST_MATCH_CASES = [
    ([("a", 0, "x", "abcdefghij"), ("b", 0, "n", None)], "b", "PERFECT_MATCH"),
    ([("a", 0, "xn", "abcdefghij"), ("b", -7, "", None)], "b", "NEAREST_CLAIM_FOUND"),
    ([("a", -3, "", "abc"), ("b", 3, "", "abcd")], "b", "NEAREST_CLAIM_FOUND"),
    ([("a", 8, "n", "abcdefghiX")], "a", "NPPES_MATCH_HIGH_CONFIDENCE"),
    (
        [("a", 0, "", "abcdefghXX"), ("b", 8, "n", "abcdefghij")],
        "a",
        "FUZZY_PROVIDER_MATCH",
    ),
    ([("a", 900, "", "abcdefXXXX")], "a", "FUZZY_MATCH_STATE_VERIFIED"),
    (
        [("a", 20, "", "ABCDEFGHIJ"), ("b", 21, "n", "abcdefghij")],
        "a",
        "NO_RELATED_CLAIM",
    ),
]


@pytest.fixture
def tied_dir(tmp_path) -> str:
    """Write synthetic tables with nulls, duplicate IDs and names that differ only in case."""
    claims = [
        claim("a", 0, "1", None, member="no roster"),
        claim("a", 0, "1", "Ann Lee", member="A", state="QA"),
        claim("a", 0, "2", "Ann Lee", member="B", state="QB"),
        claim("b", 0, [None], "", member=None),
        claim("c", 0, "", "Bo Stone", member="C", state="QB"),
        claim("c", 40, "3", "Bo Stane", member="A", state="QA"),
        claim("d", 40, "3", None, member="B"),
        {**claim("0", 0, "1", "Ann Lee", member="A"), "service_start_date": None},
    ]
    names = {
        "A": ["ann lee", "Ann Lee", None],
        "B": ["ANN LEE", ""],
        "C": ["Bo Stone"],
        None: "x",
    }
    rosters = [(member, None, name) for member in names for name in names[member]]
    requests = product(
        [None, DAY, DAY + timedelta(20), DAY + timedelta(40)],
        [None, "1", "3"],
        [None, "", "Ann Lee", "ann le", "Bo Stonex", "Bo Stxxe"],
        [None, "QA"],
    )
    add_rows(tmp_path, "claims", claims * 2)
    add_rows(tmp_path, "member_providers", rosters * 2)
    add_rows(
        tmp_path,
        "encounters",
        [(n, None, *fields) for n, fields in enumerate(requests)],
    )
    return str(tmp_path)


def test_request_values_are_safe_from_sql_injection(spark):
    # Synthetic SQL injection payload.
    name = "x'); DROP TABLE claims; -- {claims} :encounter_dos"
    payload = json.dumps(
        {"encounter_dos": "2024-02-01", "encounter_npi": 7, "provider_name": name}
    )
    roster_df = make_df(spark, "member_providers", [("M", None, name)])
    response = request.build_response(
        payload, make_df(spark, "claims", [claim("a", 0, "7")]), roster_df
    )
    (match,) = json.loads(response)["data"]
    assert (match["match_status"], match["name_fuzzy_score"]) == ("PERFECT_MATCH", 1)


def test_request_without_date_returns_no_matches(spark, odd_dir):
    tables = read_tables(spark, odd_dir, "claims", "member_providers")
    assert (
        json.loads(request.build_response('{"provider_name": "Bo"}', *tables))["data"]
        == []
    )


@pytest.mark.parametrize(
    "payload",
    [None, "", "{}", "[1]", "{", '{"encounter_dos": "soon"}', '{"provider_name": 3}'],
)
def test_invalid_payload_is_rejected(payload):
    with pytest.raises(request.InvalidRequestError):
        request.parse_request(payload)


def match_claims_sequentially(
    encounters: list[dict], claims: list[dict], max_days: int
) -> list[tuple]:
    candidates = [
        (
            abs(e["encounter_dos"] - c["service_start_date"]).days,
            e["encounter_npi"]
            not in set((c["rendering_provider_npi"] or [])[:1]) - {None},
            e["encounter_id"],
            c["claim_id"],
        )
        for e in encounters
        if e["member_id"] is not None and e["encounter_dos"]
        for c in claims
        if e["member_id"] == c["member_id"] and c["service_start_date"]
    ]
    pairs = brute_force.greedy_pairs(pair for pair in candidates if pair[0] <= max_days)
    matches = {
        encounter_id: (claim_id, days, not npi_mismatch)
        for days, npi_mismatch, encounter_id, claim_id in pairs
    }
    return [
        (e["encounter_id"], *matches.get(e["encounter_id"], [None] * 3))
        for e in encounters
    ]


def test_distributed_assignment_matches_sequential_for_skewed_member(
    spark, monkeypatch
):
    monkeypatch.setattr(assignment, "MAX_ROWS_IN_TASK", 25)
    rng = Random(4)
    members = ["hot"] * 8 + ["a", "b"]
    npis = ["1", "2", None]
    claims = [
        claim(
            f"C{rng.randrange(90)}",
            day_offset,
            [rng.choice(npis)],
            member=rng.choice(members),
        )
        for day_offset in rng.choices([0, 1, 1, 3, 3, 6], k=70)
    ]
    encounters = [
        {
            "encounter_id": n,
            "member_id": rng.choice(members),
            "encounter_dos": DAY + timedelta(rng.choice([0, 2, 4])),
            "encounter_npi": rng.choice(npis),
        }
        for n in range(60)
    ]
    assigned_df = assignment.assign_claims(
        make_df(spark, "encounters", encounters), make_df(spark, "claims", claims), 2
    )
    assert_rows_equal(assigned_df, match_claims_sequentially(encounters, claims, 2))
