import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from caremill.llm import jobs, plain_sql, quality
from caremill.llm.quality import Rule, RuleProfile
from caremill.llm.text_measures import TextMeasures
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    read_source_table,
    to_tuples,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

WORDS = generate_text(3).replace(".", "").split()
# Synthetic low-quality texts, keyed by the rule that must reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:30] * 3),
    "repeated_lines": generate_text(4) + "\nHome" * 9,
    "echoed_words": " ".join(f"{word} {word}" for word in WORDS),
    "symbols": "### ".join(WORDS),
    "short_words": " ".join(chr(0x4E00 + n) for n in range(80)),
    "long_words": " ".join(word * 4 for word in WORDS),
    "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(WORDS)),
    "shouting": generate_text(5, language="cc").upper(),
    "bullet_list": "\n".join(f"- {line}" for line in generate_text(6).splitlines()),
    "teasers": generate_text(7).replace(".\n", "...\n"),
}


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_full_and_filtered_batches():
    random = Random(1)
    texts = [
        "".join(random.choices("ab  é#\n\t", k=random.randrange(40)))
        for _ in range(500)
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    mask = np.array([random.random() < 0.5 for _ in texts])
    measures = TextMeasures(pa.array(["cut off", *texts])[1:])
    assert len(measures.n_echo_words) == len(measures.n_lines) == len(texts)
    for batch, batch_texts in (
        (measures.where(mask), np.array(texts, object)[mask]),
        (measures, texts),
    ):
        actual = zip(*(getattr(batch, name) for name in METRIC_COLUMNS), strict=True)
        assert list(actual) == list(map(plain_measures, batch_texts))


def test_each_rule_rejects_low_quality_text_and_accepts_clean_text():
    clean_texts = [
        generate_text(9, language=language) for language in ("aa", "bb", "cc")
    ]
    for rule in quality.RULES:
        rejected = rule.rejects(
            TextMeasures(pa.array([LOW_QUALITY_TEXTS[rule.name], *clean_texts]))
        )
        assert rejected.tolist() == [True, False, False, False], rule.name


def test_rules_are_stably_sorted_by_rejections_per_cost():
    rule_stats = {
        "dear": (90, 9.0),
        "idle": (0, 1.0),
        "cheap": (20, 0.1),
        "twin": (0, 1.0),
    }
    profiles = [
        RuleProfile(Rule(name, None), 100, *stats) for name, stats in rule_stats.items()
    ]
    assert [r.name for r in quality.order_rules_by_efficiency(profiles)] == [
        "cheap",
        "dear",
        "idle",
        "twin",
    ]


def test_profiling_uses_bounded_sample(spark):
    docs = documents(
        spark, ["short", generate_text(1), generate_text(2), generate_text(3)] * 250
    )
    short_profile, repeated_profile = quality.profile_rules(
        docs, quality.RULES[:2], sample_documents=200
    )
    assert 150 < short_profile.documents < 250 and 30 < short_profile.rejected < 70
    assert repeated_profile.rejected == 0 and repeated_profile.seconds > 0


def test_cascade_short_circuits_after_first_rejection(spark):
    def reject_symbols_or_raise_if_short(measures):
        if (measures.n_words < 50).any():
            raise ValueError("A short text got through.")
        return measures.n_symbols > 0

    rules = [quality.TOO_SHORT, Rule("later", reject_symbols_or_raise_if_short)]
    result_df = quality.run_cascade(
        documents(spark, ["#", generate_text(1), generate_text(2) + "#"]), rules
    )
    assert_rows_equal(
        result_df.select("doc_id", "rejected_by"),
        [(0, "too_short"), (1, None), (2, "later")],
    )
    assert "Exchange" not in physical_plan(result_df.where("kept"))
    assert physical_plan(result_df.where("kept")).count("ArrowEvalPython") == 1


def test_handles_edge_cases_and_empty_input(spark):
    docs, rows = make_edge_case_documents(spark)
    result_df = quality.apply_quality_rules(docs, measures=METRIC_COLUMNS)
    expected = [
        (doc_id, *plain_measures(text), text in EDGE_CASE_TEXTS[-3:], "extra")
        for doc_id, text in rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", *METRIC_COLUMNS, "kept", "`a.b`"), expected
    )
    assert quality.apply_quality_rules(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql_and_labels(spark, sample_dir):
    result = jobs.document_quality(spark, sample_dir).toArrow()
    assert_matches_sql(result, sample_dir, plain_sql.DOCUMENT_QUALITY)
    labelled = result.join(
        read_source_table(sample_dir, "labels"), "doc_id", join_type="inner"
    )
    for n_words, kept, quality_label in to_tuples(
        labelled.select(["n_words", "kept", "quality"])
    ):
        assert kept == bool(quality_label and n_words >= 50)
