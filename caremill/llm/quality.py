"""Document quality filters, run as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects only the cost. Each rule's runtime
and rejection rate are profiled on a sample. The rules then run in descending order of rejections
per second, each on the documents that passed all earlier rules.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caremill.llm.batches import slices, sanitize_text, with_computed_columns
from caremill.llm.text_measures import TextMeasures

SAMPLE_DOCUMENTS = 2_000
_PROFILING_TASKS = 4


@dataclass(frozen=True)
class Rule:
    """A named quality filter. ``rejects`` maps a batch's text measures to one boolean per text."""

    name: str
    rejects: Callable[[TextMeasures], np.ndarray]


@dataclass(frozen=True)
class RuleProfile:
    """Rejection count and runtime of a rule when run in isolation on the sample."""

    rule: Rule
    documents: int
    rejected: int
    seconds: float

    @property
    def rejections_per_second(self) -> float:
        """Rejections per second, smoothed by 0.5 so that rules with none are ordered by cost."""
        return (self.rejected + 0.5) / max(self.seconds, 1e-9)


TOO_SHORT = Rule("too_short", lambda m: m.n_words < 50)
REPEATED_PHRASES = Rule("repeated_phrases", lambda m: 2 * m.n_repeat_words > m.n_words)

# No rule uses a language-specific vocabulary. Most follow Rae et al., "Scaling language models" (2021).
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("echoed_words", lambda m: m.n_echo_words > 0.3 * m.n_words),
    Rule("symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    Rule("short_words", lambda m: m.word_chars < 2 * m.n_words),
    Rule("long_words", lambda m: m.word_chars > 12 * m.n_words),
    Rule("few_letters", lambda m: m.n_letter_words < 0.7 * m.n_words),
    Rule("shouting", lambda m: 2 * m.n_capital_words > m.n_words),
    Rule("bullet_list", lambda m: m.n_bullet_lines > 0.9 * m.n_lines),
    Rule("teasers", lambda m: m.n_ellipsis_lines > 0.3 * m.n_lines),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    text_column: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the requested ``measures`` from ``TextMeasures``.

    ``rejected_by`` is the first rule in the cascade that rejects the document. If several rules
    would, it depends on the profiled order; ``kept`` never does. Texts are not truncated, and null
    is treated as an empty text. Rows are evaluated independently, including duplicates, and empty
    input gives empty output.
    """
    profiles = profile_rules(docs, rules, text_column, sample_documents)
    return run_cascade(docs, order_rules_by_efficiency(profiles), measures, text_column)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_column: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> list[RuleProfile]:
    """Measure each rule's runtime and rejection count on about ``sample_documents`` random rows."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                results = [
                    _profile_rule(rule, texts) | {"rule": i}
                    for i, rule in enumerate(rules)
                ]
                yield pa.RecordBatch.from_pylist(results)

    fraction = min(1.0, sample_documents / max(docs.count(), 1))
    totals = (
        docs.sample(fraction, seed=0)
        .select(sanitize_text(text_column).alias("text"))
        .repartition(_PROFILING_TASKS)
        .mapInArrow(
            profile_batches, "documents long, rejected long, seconds double, rule long"
        )
        .groupBy("rule")
        .sum("documents", "rejected", "seconds")
    )
    totals_by_rule = (
        {rule_idx: sums for rule_idx, *sums in totals.collect()} if rules else {}
    )
    return [
        RuleProfile(rule, *totals_by_rule.get(i, (0, 0, 0.0)))
        for i, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejections per second. Ties keep their input order."""
    return [
        profile.rule
        for profile in sorted(profiles, key=lambda p: -p.rejections_per_second)
    ]


def run_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    measures: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Like ``apply_quality_rules``, but run the rules in the given order. Requires no shuffle."""

    def evaluate_batch(texts: pa.Array) -> list:
        remaining, row_indices = TextMeasures(texts), np.arange(len(texts))
        measure_values = [getattr(remaining, name) for name in measures]
        rejected_by = np.full(len(texts), None)
        for rule in rules:
            if len(row_indices) and (is_rejected := rule.rejects(remaining)).any():
                rejected_by[row_indices[is_rejected]] = rule.name
                remaining, row_indices = (
                    remaining.where(~is_rejected),
                    row_indices[~is_rejected],
                )
        return [*measure_values, rejected_by]

    schema = ", ".join([*(f"{name} long" for name in measures), "rejected_by string"])
    evaluated = with_computed_columns(
        docs, sanitize_text(text_column), schema, evaluate_batch
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def _profile_rule(rule: Rule, texts: pa.Array) -> dict:
    # Warm up before timing: the first call in a process includes import overhead.
    rule.rejects(TextMeasures(texts[:1]))
    start_time = time.thread_time()
    n_rejected = int(rule.rejects(TextMeasures(texts)).sum())
    return {
        "documents": len(texts),
        "rejected": n_rejected,
        "seconds": time.thread_time() - start_time,
    }
