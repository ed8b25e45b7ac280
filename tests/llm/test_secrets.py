"""Tests for secret scanning and redaction. All credentials in this module are fake."""

import re
from hashlib import sha256
from math import log2
from random import Random

import pytest

from caremill.llm import jobs, secret_scan
from caremill.llm.guess_cost import (
    ALPHABET_CHOICE_BITS,
    SEGMENT_PENALTY_BITS,
    GuessCostEstimator,
)
from tests.llm.texts import documents, make_edge_case_documents, generate_text
from tests.support import add_rows, assert_rows_equal, read_source_table, to_tuples

GUESSER = GuessCostEstimator([secret_scan.COMMON_WORDS])
HEX_TOKEN = sha256(b"made up").hexdigest()[:40]
ACCESS_KEY = "AKIA" + "MADEUP2TEST4ONLY"


def reference_pattern_matches(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            (m, 0, len(m[2]) >= 8)
            for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        ),
        *((m, 1, len(m[0]) >= 16) for m in re.finditer("AKIA[A-Z0-9]+", text)),
        *((m, 2, len(m[0]) >= 32) for m in re.finditer("[0-9a-f]+", text)),
    ]
    spans = sorted(
        (m.start(), kind, m.end()) for m, kind, long_enough in matches if long_enough
    )
    return [(secret_scan.PATTERN_KINDS[kind], start, end) for start, kind, end in spans]


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("Summer2019", ["word", "date"]),
        ("dragon31.12.1984", ["word", "date"]),
        ("xxxxxxxxxxxx", ["repeat"]),
        ("monkeymonkeymonkey", ["repeat"]),
        ("zxcvbnmadmin", ["keyboard_walk", "word"]),
        ("1qazxsw2", ["keyboard_walk"]),
        ("mnopqrstuv", ["sequence"]),
        ("secretk7Qz9Xv2secret", ["word", "brute_force", "word"]),
    ],
)
def test_min_cost_segmentation_identifies_patterns(value, patterns):
    segments = GUESSER.segment(value)
    assert [segment.pattern for segment in segments] == patterns
    assert "".join(value[s.start : s.end] for s in segments) == value


def test_guess_cost_is_minimum_over_all_segmentations():
    ranks = {"cup": 2, "pcu": 3, "upcu": 4}

    def segment_bits(segment: str) -> float:
        alphabets = [
            ("28", 10),
            ("28c", 16),
            ("cup", 26),
            ("28cup", 36),
            ("28cup~", 95),
        ]
        brute_force_bits = min(
            len(segment) * log2(size)
            for chars, size in alphabets
            if set(segment) <= set(chars)
        )
        return min(
            ALPHABET_CHOICE_BITS + brute_force_bits, log2(ranks.get(segment, 2**99))
        )

    def min_bits(value: str) -> float:
        split_costs = (
            segment_bits(value[:n]) + SEGMENT_PENALTY_BITS + min_bits(value[n:])
            for n in range(1, len(value))
        )
        return min([segment_bits(value), *split_costs])

    random = Random(1)
    estimator = GuessCostEstimator([ranks])
    values = (
        "".join(random.choices(["c", "u", "p", "cup", "2", "8", "~"], k=5))
        for _ in range(400)
    )
    # Exclude repeats, dates and keyboard walks so only word and brute-force patterns apply.
    for value in (v for v in values if not re.search(r"(.+)\1|\d{4}|u8|8u", v)):
        assert estimator.bits(value) == pytest.approx(min_bits(value)), value


@pytest.mark.parametrize(
    "text, added",
    [
        ("pwd: 'k7#Qz 9!'", ["k7#Qz 9!"]),
        ("PASSWORD=abcdefgh!x9$Lq, next", ["abcdefgh!x9$Lq"]),
        ("My passphrase is Tr0ub4dor&3.", ["Tr0ub4dor&3"]),
        ("db://ann:s3Xk9vQ@host and Bearer eyJ9.x7Kq2", ["s3Xk9vQ", "eyJ9.x7Kq2"]),
        ("pwd = changeme; pwd: ******** token: ${TOKEN} secret=<your secret>", []),
        (
            "pwd = getpass(prompt); the password is unobtainable, if token == x9Kq2Lz8",
            [],
        ),
        (f'token = "{HEX_TOKEN}"', []),
    ],
)
def test_entropy_check_flags_only_hard_to_guess_values_in_credential_context(
    text, added
):
    findings = secret_scan.find_secrets(text, GUESSER)
    assert [
        text[s.start : s.end]
        for s in findings
        if s.kind == secret_scan.HIGH_ENTROPY_KIND
    ] == added


def test_fixed_patterns_match_reference_on_edge_case_texts(spark):
    random = Random(2)
    parts = [
        "Token",
        "ſecret",
        "api_KEY",
        *"=: '😀\n",
        "abcd",
        HEX_TOKEN[:16],
        HEX_TOKEN,
        "AKIA",
        ACCESS_KEY,
    ]
    texts = ["".join(random.choices(parts, k=12)) for _ in range(600)]
    texts.append(f"{generate_text(1, 30_000)} secret={'Zq9+' * 5_000}")
    for row in secret_scan.scan_secrets(documents(spark, texts)).collect():
        pattern_matches = [
            s[:3] for s in row.secrets if s.kind in secret_scan.PATTERN_KINDS
        ]
        assert pattern_matches == reference_pattern_matches(row.text)


def test_corpus_vocabulary_words_are_not_flagged(spark):
    vocabulary = secret_scan.build_vocabulary(
        documents(spark, ["Quixolotl wuv, wuv"] * 5 + ["once", None])
    )
    assert vocabulary == ["wuv", "quixolotl"]
    assert secret_scan.find_secrets("pwd: quixolotl", GUESSER)
    assert not secret_scan.find_secrets(
        "pwd: quixolotl", GuessCostEstimator([vocabulary])
    )


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    texts = [f'{ACCESS_KEY} é token = "{HEX_TOKEN}" pwd: k7#Qz9!', None, "clean"]
    redacted_df = secret_scan.redact_secrets(
        documents(spark, texts), length_column="n_chars"
    )
    expected = '[REDACTED] é token = "[REDACTED]" pwd: [REDACTED]'
    actual_df = redacted_df.select("text", "n_chars")
    assert_rows_equal(
        actual_df, [(expected, len(expected)), (None, None), ("clean", None)]
    )
    assert not secret_scan.find_secrets(expected, GUESSER)


def test_redaction_preserves_key_name_unless_it_overlaps_another_secret(spark):
    cases = {
        "api_key: 'k7Qz9Xv2'": "api_key: '[REDACTED]'",
        "pwd: token=k7Qz9Xv2": "pwd: [REDACTED]",
        f"{HEX_TOKEN}api_key=k7Qz9Xv2": "[REDACTED]pi_key=[REDACTED]",
    }
    redacted_df = secret_scan.redact_secrets(documents(spark, list(cases)))
    assert_rows_equal(
        redacted_df.select("doc_id", "text"), list(enumerate(cases.values()))
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs, rows = make_edge_case_documents(spark)
    assert_rows_equal(
        secret_scan.scan_secrets(docs).select("doc_id", "secrets"),
        [(doc_id, []) for doc_id, _ in rows],
    )
    assert_rows_equal(secret_scan.redact_secrets(docs), docs)
    empty_df = documents(spark, [])
    assert secret_scan.scan_secrets(
        empty_df, secret_scan.build_vocabulary(empty_df)
    ).isEmpty()


def test_job_hashes_pattern_spans_and_reports_no_extra_spans_in_prose(
    spark, sample_dir
):
    expected = []
    for doc_id, text in to_tuples(
        read_source_table(sample_dir, "documents").select(["doc_id", "text"])
    ):
        spans = reference_pattern_matches(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in secret_scan.PATTERN_KINDS
        )
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(
        jobs.document_secrets(spark, sample_dir).drop("guess_bits"), expected
    )


def test_job_assignment_span_covers_key_and_value(spark, tmp_path):
    cases = [
        ("password=abcdefgh", (1, 0, 0), "assign:0:17"),
        ("password=example", (0, 0, 0), ""),
        ('😀 "API_KEY" : "abcdefgh"', (1, 0, 0), "assign:3:23"),
        (f"token={HEX_TOKEN}", (1, 0, 1), "assign:0:46,hex:6:46"),
        (
            f"{HEX_TOKEN} secret: {ACCESS_KEY}",
            (1, 1, 1),
            "hex:0:40,assign:41:69,access:49:69",
        ),
        (None, (0, 0, 0), ""),
    ]
    add_rows(
        tmp_path, "documents", documents(spark, [text for text, *_ in cases]).toArrow()
    )
    expected = [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_rows_equal(
        jobs.document_secrets(spark, str(tmp_path)).drop("guess_bits"), expected
    )
