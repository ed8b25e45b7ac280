"""Synthetic texts and DataFrames for testing the corpus operators."""

import os
from functools import cache
from itertools import product
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from caremill.llm.tables import SCHEMAS
from caremill.llm.tokens import DEFAULT_TOKENIZER
from tests.support import make_df

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ber keit zu ach ver ö".split(),
    "cc": "да но ве ли ко ро сто жи".split(),
}


def generate_text(seed: int, n_words: int = 120, language: str = "aa") -> str:
    """Generate text in a synthetic language, with ten words per sentence and five sentences per line."""
    vocabulary = [
        "".join(parts)
        for n in (2, 3)
        for parts in product(SYLLABLES[language], repeat=n)
    ]
    words = Random(seed).choices(vocabulary, k=n_words)
    separators = (
        {0: ".\n"}.get(n % 50, " " if n % 10 else ". ") for n in range(1, n_words + 1)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators, strict=True)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "One two",
    "\x00 nul\x00 \x1c\x1f ends ",
    "wide\u00a0 spaces\u2003 \u3000 and\u0085 \u2028\n\n  more  ",
    "ÉTÉ İstanbul ǅ straße 漢字 かな 😀😀 e\u0301",
    "it's they'll 'S 3.14, 1,000; (a.b) \"x\"!? #1 50% *",
    "a <|endoftext|>  <|endoftext|>b\n <|endoftext|> <|endoftext",
    "line\nline\n\nline\r\n \n \nline",
    "o" * 5000,
    generate_text(0),
    generate_text(0),
    generate_text(1, 30_000),
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score Kept rejected_by predicted sentences secrets redacted ids decoded lang_pred rejected
    fingerprint component_id identity first leader others piece start length row key part offset
    sequence_id host path rule verdict template purity shape label rank id vector tie _rank
    _key_hash mixed a.b
""".split()


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return make_df(spark, SCHEMAS["documents"], list(rows)).coalesce(2)


def make_edge_case_documents(spark: SparkSession) -> tuple[DataFrame, list[tuple]]:
    """Build documents from ``EDGE_CASE_TEXTS``, plus a duplicate row and a row with a null ID.

    Return a DataFrame with conflicting columns added, and the rows as ``(doc_id, text)`` tuples.
    """
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id")]
    ids, texts = map(list, zip(*rows, strict=True))
    return add_conflicting_columns(documents(spark, texts, ids)), rows


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
