"""Secret detection and redaction.

Fixed patterns match credential assignments, access keys and long hexadecimal strings. In addition,
every value that appears in a credential context is scored for password strength. Placeholders and
ordinary words are easy to guess and are ignored; high-entropy values are treated as real secrets.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, lower, regexp_extract_all

from caremill.functions.columns import column, unique_column_name
from caremill.llm.batches import (
    broadcast_with_worker_cache,
    sanitize_text,
    with_computed_columns,
)
from caremill.llm.guess_cost import MIN_PATTERN_LENGTH, GuessCostEstimator
from caremill.scratch import materialize_with_sum

PATTERN_KINDS = ("assign", "access", "hex")
HIGH_ENTROPY_KIND = "credential"
MIN_BITS = 20.0
MAX_VOCABULARY_SIZE = 100_000
PLACEHOLDER = "[REDACTED]"

# Very common passwords and documentation placeholders, most likely first.
COMMON_WORDS = """
    password secret token key pass admin test example changeme your here none null true false
    required optional default string value sample dummy placeholder redacted hidden empty undefined
    user root login guest demo api access private auth new old the insert enter replace change this
    not set todo foo bar baz welcome letmein qwerty iloveyou monkey dragon master sunshine princess
    football baseball shadow superman hello love hunter summer winter spring autumn invalid
    incorrect expired missing unknown wrong correct reset
""".split()

# Maps each kind to (regex, capture group holding the secret, minimum length of that group).
_PATTERNS = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

_KEY_NAME_PATTERN = r"(?:api|access|private|secret)[_ -]?key"
_CREDENTIAL_NAME_PATTERN = (
    rf"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|{_KEY_NAME_PATTERN})"
)
_QUOTED_VALUE_PATTERN = r""""([^"\n]+)"|'([^'\n]+)'"""
_UNQUOTED_VALUE_PATTERN = r"""([^\s"',;]*[^\s"',;.)])"""
# After "is" or a space, treat a purely alphabetic word as prose, however rare it is.
_NOT_WORD_LOOKAHEAD = r"(?![^\W\d_]+[.,;:!?)]*(?:\s|$))"
_CONTEXT_PATTERNS = (
    rf"""(?i){_CREDENTIAL_NAME_PATTERN}["']?[ \t]*+(?:=>|:=|=(?!=)|:)[ \t]*+(?:{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN})""",
    rf"(?i)(?:{_CREDENTIAL_NAME_PATTERN} (?:is|was):?|--{_CREDENTIAL_NAME_PATTERN}|\bbearer) +(?:{_QUOTED_VALUE_PATTERN}|{_NOT_WORD_LOOKAHEAD}{_UNQUOTED_VALUE_PATTERN})",
    r"://[^\s/:@]+:([^\s/@]+)@",
)
# Templates, variables and function calls reference a secret without exposing its value.
_REFERENCE_PATTERN = re.compile(
    r"\[.*\]|<.*>|[$%]?\{.*\}|\$[A-Z_]+|%\w+%|[A-Za-z_.]+[(\[].*"
)
_PREFILTER_PATTERN = (
    rf"(?i:{_CREDENTIAL_NAME_PATTERN}|bearer)|AKIA|[0-9a-f]{{32}}|://[^\s/:@]+:"
)

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, bits: double, value_start: long>>"


class Secret(NamedTuple):
    """A span in code points, end exclusive. ``bits`` is set only for values in a credential context.

    The secret value begins at ``value_start``, which differs from ``start`` only for assignments.
    """

    kind: str
    start: int
    end: int
    bits: float | None
    value_start: int


def scan_secrets(
    docs: DataFrame,
    vocabulary: Sequence[str] = (),
    min_bits: float = MIN_BITS,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each full text, ordered by start, then kind.

    Matches of the ``PATTERN_KINDS`` are always reported with their full span, so an assignment's
    span starts at its name. A value in a credential context is reported as ``credential`` if no
    fixed-pattern value covers it and its guess cost is at least ``min_bits``. ``vocabulary`` lists
    the words an attacker is assumed to know, most likely first; see ``build_vocabulary``.

    A null or empty text has no secrets. Rows are scanned independently, including duplicates, and
    empty input gives empty output.
    """
    get_estimator = broadcast_with_worker_cache(
        docs.sparkSession, [COMMON_WORDS, list(vocabulary)], GuessCostEstimator
    )

    def scan_batch(texts: pa.Array) -> list:
        secrets = [[]] * len(texts)
        for i, text in _prefilter_texts(texts):
            secrets[i] = find_secrets(text, get_estimator(), min_bits)
        return [secrets]

    return with_computed_columns(
        docs, sanitize_text(text_column), _SECRETS_SCHEMA, scan_batch
    )


def redact_secrets(
    docs: DataFrame,
    vocabulary: Sequence[str] = (),
    min_bits: float = MIN_BITS,
    placeholder: str = PLACEHOLDER,
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the values found by ``scan_secrets`` with ``placeholder``, merging overlapping ones.

    No rows are dropped, and texts without secrets, including nulls, are unchanged. If
    ``length_column`` exists, it is updated to the new length of each redacted text.
    """
    get_estimator = broadcast_with_worker_cache(
        docs.sparkSession, [COMMON_WORDS, list(vocabulary)], GuessCostEstimator
    )

    def redact_batch(texts: pa.Array) -> list:
        redacted_texts = [None] * len(texts)
        for i, text in _prefilter_texts(texts):
            if secrets := find_secrets(text, get_estimator(), min_bits):
                redacted_texts[i] = placeholder.join(
                    _split_around_secrets(text, secrets)
                )
        return [redacted_texts]

    redacted_column = unique_column_name(docs, "redacted")
    df = with_computed_columns(
        docs, sanitize_text(text_column), f"{redacted_column} string", redact_batch
    )
    if length_column in docs.columns:
        length = coalesce(F.length(redacted_column), column(length_column))
        df = df.withColumn(length_column, length)
    return df.withColumn(
        text_column, coalesce(redacted_column, column(text_column))
    ).drop(redacted_column)


def build_vocabulary(
    docs: DataFrame, max_size: int = MAX_VOCABULARY_SIZE, text_column: str = "text"
) -> list[str]:
    """Return the corpus vocabulary in descending order of frequency across all texts.

    A word needs a relative frequency of at least ``1 / max_size``, which caps the vocabulary at
    ``max_size`` words.
    """
    words = regexp_extract_all(
        sanitize_text(text_column), lit(rf"\p{{L}}{{{MIN_PATTERN_LENGTH},}}"), 0
    )
    counts, total = materialize_with_sum(
        docs.select(explode(words).alias("word"))
        .groupBy(lower("word").alias("word"))
        .count(),
        "count",
    )
    # The minimum count keeps a secret that occurs a few times in a small corpus out of the vocabulary.
    frequent = counts.where(
        (col("count") >= max(total / max_size, 5)) & (F.length("word") <= 24)
    )
    return [
        word
        for word, _ in sorted(frequent.collect(), key=lambda row: (-row[1], row[0]))
    ]


def find_secrets(
    text: str, estimator: GuessCostEstimator, min_bits: float = MIN_BITS
) -> list[Secret]:
    """Return the secrets in a single text, as reported by ``scan_secrets``."""
    pattern_secrets = sorted(
        (
            Secret(
                kind,
                *m.span(),
                estimator.bits(m[group]) if group else None,
                m.start(group),
            )
            for kind, (pattern, group, min_length) in _PATTERNS.items()
            for m in re.finditer(pattern, text)
            if len(m[group]) >= min_length
        ),
        key=lambda secret: secret.value_start,
    )
    starts = [s.value_start for s in pattern_secrets]
    max_ends = [0, *accumulate((s.end for s in pattern_secrets), max)]
    value_spans = {
        m.span(m.lastindex)
        for context in _CONTEXT_PATTERNS
        for m in re.finditer(context, text)
    }
    high_entropy_secrets = [
        Secret(HIGH_ENTROPY_KIND, start, end, bits, start)
        for start, end in sorted(value_spans)
        if end > max_ends[bisect_right(starts, start)]
        and not _REFERENCE_PATTERN.fullmatch(text, start, end)
        and (bits := estimator.bits(text[start:end])) >= min_bits
    ]
    return sorted(
        pattern_secrets + high_entropy_secrets, key=lambda secret: secret.start
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return ``(index, text)`` for texts that may contain a secret, using one fast regex scan."""
    indices = np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return zip(indices.tolist(), texts.take(indices).to_pylist(), strict=True)


def _split_around_secrets(text: str, secrets: Sequence[Secret]) -> Iterator[str]:
    """Yield the substrings before, between and after the merged spans of secret values."""
    max_end = -1
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > max_end:
            yield text[max(max_end, 0) : start]
        max_end = max(max_end, end)
    yield text[max(max_end, 0) :]
