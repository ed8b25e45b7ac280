"""Compression-based language identification.

Each language has a zstandard raw-content dictionary: a plain list of its frequent words. A text is
compressed with each dictionary and assigned the language with the smallest compressed size. It is
rejected if another language, or the no-dictionary baseline, compresses it nearly as well, both as
a whole and chunk by chunk.

Word lists make better dictionaries than running text. A licence or quotation in a dictionary would
compress to almost nothing, biasing every document that contains it towards that language.
"""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    right,
    shiftright,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from caremill.functions.columns import column
from caremill.llm.batches import (
    broadcast_with_worker_cache,
    sanitize_text,
    with_computed_columns,
)
from caremill.operators.ranking import first_per_key

UNDETERMINED = "und"
MAX_EXCERPTS = 1024
EXCERPT_CHARACTERS = 1024
DICTIONARY_CHARACTERS = 2**18
MAX_LANGUAGES = 200
MIN_MARGIN = 0.02

# Compress in windows of this size; otherwise a long text's self-matches outweigh the dictionary.
WINDOW_BYTES = 2048
# Chunks are short enough to be monolingual. Their margins are noisier, so the threshold is higher.
CHUNK_BYTES = 256
CHUNK_MARGIN_FACTOR = 3
# Without padding, zstd would store a short text uncompressed regardless of the dictionary.
_PADDING = bytes(40)
# The lazy strategy finds most matches, and matches of five or more bytes are rarely coincidental.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 5,
    "search_log": 3,
    "hash_log": 17,
    "chain_log": 17,
    "window_log": 21,
}

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()
# The length cap splits scripts written without spaces into tokens of at most 16 characters.
_WORD_PATTERN = r"[\p{L}\p{M}]{1,16}"


def train_dictionaries(
    docs: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    max_excerpts: int = MAX_EXCERPTS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Train a dictionary per language from excerpts of up to ``max_excerpts`` distinct texts.

    Texts are hashed into that many buckets, and one excerpt is taken from the text with the
    smallest hash in each. Duplicates therefore count once, and the result is independent of row
    order and partitioning. Words with the highest document frequency come last, where
    back-references are cheapest. Rows with a null language or no letters are ignored. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    texts = docs.select(
        column(language_column).cast("string").alias("language"),
        sanitize_text(text_column).alias("text"),
    ).where(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    max_start = greatest(length("text") - EXCERPT_CHARACTERS + 1, lit(1))
    start = (pmod(shiftright("draw", 32), max_start) + 1).cast("int")
    candidates = texts.withColumn("draw", xxhash64("text")).select(
        "language",
        "draw",
        pmod("draw", lit(max_excerpts)).alias("slot"),
        substring("text", start, EXCERPT_CHARACTERS).alias("excerpt"),
    )
    sampled = first_per_key(candidates, ["language", "slot"], ["draw"])
    word_lists = _build_word_lists(sampled).head(max_languages + 1)
    if len(word_lists) > max_languages:
        raise ValueError(
            f"{language_column} names more than {max_languages} languages."
        )
    return {
        language: _normalize_texts(pa.array([words]))[0]
        for language, words in sorted(word_lists)
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    text_column: str = "text",
) -> DataFrame:
    """Add the prediction ``lang_pred``, its ``score``, and the flags ``mixed`` and ``rejected``.

    The score is the margin: the fraction of bytes saved relative to the runner-up, from 0 to 1. A
    text scoring below ``min_margin`` is flagged as mixed if its chunks have high margins (e.g. a
    long quotation in another known language), and as rejected otherwise. Its best language is
    still reported, with ties broken alphabetically. A text that is null or has no letters is
    rejected as ``und`` with score 0, as is every text if there are no dictionaries. Texts are not
    truncated. Rows are classified independently, including duplicates, and empty input gives empty
    output.
    """
    languages = sorted(dictionaries)
    contents = [dictionaries[language] for language in languages]
    get_compressors = broadcast_with_worker_cache(
        docs.sparkSession, contents, _build_compressors
    )

    def classify_batch(texts: pa.Array) -> list:
        predictions = np.full(len(texts), UNDETERMINED, object)
        margin = np.zeros(len(texts))
        is_mixed = np.zeros(len(texts), bool)
        is_valid = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(languages)
        if is_valid.any():
            best_idx, margin[is_valid] = _classify_texts(
                texts.filter(is_valid), get_compressors()
            )
            predictions[is_valid] = np.array(languages, object)[best_idx]
        if (is_ambiguous := is_valid & (margin < min_margin)).any():
            chunk_margins = _chunk_margins(
                texts.filter(is_ambiguous), get_compressors()
            )
            is_mixed[is_ambiguous] = chunk_margins >= CHUNK_MARGIN_FACTOR * min_margin
        return [predictions, margin, is_mixed, ~is_valid | (is_ambiguous & ~is_mixed)]

    schema = "lang_pred string, score double, mixed boolean, rejected boolean"
    return with_computed_columns(
        docs, sanitize_text(text_column), schema, classify_batch
    )


def _build_word_lists(excerpts: DataFrame) -> DataFrame:
    """Join each ``language``'s top words into one string, in ascending document frequency."""
    normalized = regexp_replace(lower("excerpt"), r"[\p{Punct}\d]", "")
    words = array_distinct(regexp_extract_all(normalized, lit(_WORD_PATTERN), 0))
    grouped = excerpts.select("language", explode(words).alias("word")).groupBy(
        "language", "word"
    )
    sorted_words = sort_array(collect_list(struct("count", xxhash64("word"), "word")))[
        "word"
    ]
    word_list = right(array_join(sorted_words, " "), lit(DICTIONARY_CHARACTERS))
    return grouped.count().groupBy("language").agg(word_list)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts, map whitespace to spaces, and strip ASCII digits and punctuation."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" " + text.translate(_WHITESPACE_TO_SPACE, _DIGITS_AND_PUNCTUATION) + b" "
        for text in lowered
    ]


def _build_compressors(contents: list[bytes]) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per dictionary, followed by a no-dictionary baseline."""
    params = zstandard.ZstdCompressionParameters(
        **_ZSTD_PARAMS, write_content_size=0, write_dict_id=0
    )
    dict_type = zstandard.DICT_TYPE_RAWCONTENT
    dictionaries = [
        zstandard.ZstdCompressionDict(content, dict_type) for content in contents
    ]
    for dictionary in dictionaries:
        dictionary.precompute_compress(compression_params=params)
    return [
        zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        for dictionary in [*dictionaries, None]
    ]


def _classify_texts(
    texts: pa.Array, compressors: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each text's best dictionary and its margin."""
    sizes, text_offsets = _compressed_window_sizes(texts, compressors, WINDOW_BYTES)
    best_idx, best_size, runner_up_size = _best_and_runner_up(
        np.add.reduceat(sizes, text_offsets)
    )
    return best_idx, np.maximum(1 - best_size / runner_up_size, 0)


def _chunk_margins(texts: pa.Array, compressors: list) -> np.ndarray:
    """Return each text's margin when the best dictionary is selected per chunk."""
    sizes, text_offsets = _compressed_window_sizes(texts, compressors, CHUNK_BYTES)
    _, best_size, runner_up_size = _best_and_runner_up(sizes)
    return 1 - np.add.reduceat(best_size, text_offsets) / np.add.reduceat(
        runner_up_size, text_offsets
    )


def _compressed_window_sizes(
    texts: pa.Array, compressors: list, width: int
) -> tuple[np.ndarray, list[int]]:
    """Return a (window, compressor) matrix of compressed sizes and each text's first row index."""
    windows, text_offsets = [], []
    for text in _normalize_texts(texts):
        text_offsets.append(len(windows))
        windows += (
            text[start : start + width] + _PADDING
            for start in range(0, len(text), width)
        )
    sizes = [
        [len(compressor.compress(window)) for window in windows]
        for compressor in compressors
    ]
    return np.column_stack(sizes), text_offsets


def _best_and_runner_up(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's best dictionary index, its size, and the best size of any other compressor."""
    best_idx = sizes[:, :-1].argmin(axis=1)
    is_best = np.arange(sizes.shape[1]) == best_idx[:, None]
    return best_idx, sizes[is_best], np.where(is_best, np.inf, sizes).min(axis=1)
