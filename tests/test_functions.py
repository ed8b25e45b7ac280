import json
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col

from caremill.functions import aggregates, arrays, parsing, text
from tests.support import make_df


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.normalize_code,
            {"\xa0 a1.b\t\n": "A1.B", "a b": "A B", " ": "", None: None},
        ),
        (text.normalize_name, {" ZOË ": "zoë", "\t": None, None: None}),
        (
            lambda path: text.path_segment(path, 1),
            {"a/b/c": "b", "a/": "", "a": None, None: None},
        ),
        (
            lambda value: text.map_to_category(
                value, {"X": ["a"], "Y": ["a", "b"], "Z": []}, "other"
            ),
            {"a": "X", "b": "Y", "A": "other", None: "other"},
        ),
        (
            parsing.parse_integer,
            {"+07": 7, "-9223372036854775808": -(2**63), "9223372036854775808": None}
            | dict.fromkeys([" 1", "1\n", "1.0", "", None]),
        ),
        (
            parsing.parse_decimal,
            {"-1.50": -1.5, "3": 3} | dict.fromkeys(["1e3", "NaN", "1d", "."]),
        ),
        (
            parsing.parse_iso_date,
            {"2024-02-29": date(2024, 2, 29)}
            | dict.fromkeys(["2023-02-29", "2024-2-9", "2024"]),
        ),
        (
            parsing.parse_month_day_year,
            {"3-1-2024": date(2024, 3, 1), "12-31-9999": date(9999, 12, 31)}
            | dict.fromkeys(["02-30-2025", "2024-03-01", "3-1-24", "TBD", ""]),
        ),
        (parsing.trailing_year, {"3-1-2024": 2024, "2024-03-01": None, "024": None}),
    ],
)
def test_string_normalization_and_parsing(spark, function, cases):
    assert evaluate(spark, function, cases) == list(cases.values())


def test_name_similarity_counts_characters_and_normalizes_by_listed_name_length(spark):
    cases = {
        ("Zoë Adams!", "Zoe Adams!"): 0.9,
        ("ab", "abcdef"): -1,
        ("", "ab"): -1,
        ("", ""): 1,
    }
    scores = evaluate(
        spark,
        lambda v: text.name_similarity(v["a"], v["b"]),
        cases,
        "struct<a string, b string>",
    )
    assert scores == list(cases.values())


def test_percent_rounds_half_up_and_is_null_for_zero_denominator(spark):
    cases = {(201, 20000): 1.01, (1, 32): 3.13, (1, 3): 33.33, (0, 5): 0, (0, 0): None}
    percentages = evaluate(
        spark,
        lambda v: aggregates.percent(v["a"], v["b"]),
        cases,
        "struct<a bigint, b bigint>",
    )
    assert percentages == list(cases.values())


def test_concat_distinct_is_sorted_and_null_when_empty(spark):
    df = make_df(
        spark,
        "key int, value string",
        [(1, "b"), (1, "B"), (1, "b"), (1, None), (2, None)],
    )
    result_df = df.groupBy("key").agg(aggregates.concat_distinct("value", "+"))
    assert dict(result_df.collect()) == {1: "B+b", 2: None}


def test_select_preferred_element_falls_back_to_first(spark):
    inputs = [
        [("c", 1), ("b", 2), ("a", 3), ("a", 4)],
        [(None, 1), ("b", 2)],
        [("A", 1)],
        [],
        None,
    ]
    selected = evaluate(
        spark,
        lambda value: arrays.select_preferred_element(value, "tag", ["a", "b"])["n"],
        inputs,
        "array<struct<tag string, n int>>",
    )
    assert selected == [3, 2, 1, None, None]


def make_json_fuzz_cases() -> list[str]:
    """Generate synthetic JSON inputs, both valid and intentionally malformed."""
    rng = Random(3)
    valid_samples = [
        '{"a": "}{\\"", "b": [{}, {"c": null}], "d": "\\\\"}',
        '[{"a": [[{}, {}]]},\n {"a": 1.5, "_seal": "é"}]',
        '{"a": {}}\n {"a": []}{}',
    ]
    cases = [
        *valid_samples,
        *(
            "",
            "[]",
            "[ ]",
            "[,]",
            "[{},]",
            "[null]",
            '["{}"]',
            "[[{}]]",
            "[1]",
            "[{}][{}]",
            "[{}]]",
        ),
        *(
            "{},{}",
            "{} x",
            "{}]",
            '{"a":[{}{}]}',
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":"\n"}',
        ),
        *(
            '[""]',
            '[{}, ""]',
            "{}, null",
            '{"a":1,"a":2}',
            '{"_seal": {"a": [1]}}',
            "null",
            "7",
        ),
    ]
    for _ in range(1500):
        sample = rng.choice(valid_samples)
        offset = rng.randrange(len(sample))
        insertion = rng.choice(["", "", *'{}[],:"\\ x'])
        cases.append(
            (
                sample[:offset]
                + insertion
                + sample[offset + rng.choice([0, 1, 2, 99]) :]
            ).strip()
        )
    return cases
