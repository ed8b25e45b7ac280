"""Tokenization of full texts, with a word-level cache so that each distinct word is encoded once.

Throughout this package, a text's ``ids`` are packed into a single binary value of little-endian
unsigned 32-bit integers. Spark shuffles and hashes it as one value, and it can be decoded with
``numpy.frombuffer(ids, "<u4")``.
"""

import json
import os
import string
import struct
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from caremill.llm.batches import (
    WHITESPACE,
    byte_lookup_table,
    from_buffers,
    sorted_union,
    broadcast_with_worker_cache,
    to_buffers,
    sanitize_text,
    with_computed_columns,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
END_ID = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

CACHED_WORDS = 1_000_000
CACHED_WORD_BYTES = 32
_WORDS_PER_STRING = 256

# No token spans the boundary between a letter or digit and a following character from this set.
_PUNCTUATION = '.,;:!?#$%&*)"'
_IS_PUNCTUATION = byte_lookup_table(_PUNCTUATION.encode())
_IS_ALPHANUMERIC = byte_lookup_table((string.ascii_letters + string.digits).encode())
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_MARK = byte_lookup_table(b"\xc2\x9a\xa0\x80\x81")


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def read_tokenizer(path: str | None = None) -> dict:
    """Read and validate a ``tokenizers`` JSON file, disabling truncation and padding.

    Defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``. The tokenizer must be a byte-level
    BPE whose tokens never span a word and the whitespace or punctuation after it, because only then
    can words be encoded independently.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    spec = json.loads(Path(path).read_bytes())
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    word_delimiters = set(string.whitespace + _PUNCTUATION)
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & word_delimiters
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that leaves text unchanged."
        )
    return spec | {"truncation": None, "padding": None}


class TextEncoder:
    """Encodes texts using a function that encodes an array of words, and caches its results.

    A word includes its leading whitespace, and trailing punctuation counts as a separate word.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = to_buffers(texts)
        boundaries = sorted_union(_find_word_ends(data), offsets)
        words = from_buffers(data, boundaries, text=True).dictionary_encode()
        ids, id_offsets = to_buffers(self._ids_of(words.dictionary).take(words.indices))
        return from_buffers(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._words, distinct_words)
        cache_hits = match_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(distinct_words)), cache_hits)
        new_words = distinct_words.take(cache_misses)
        new_ids = self._encode_words(new_words)
        ids = _interleave(
            [cache_hits, cache_misses],
            [self._ids.filter(match_indices.is_valid()), new_ids],
        )
        self._remember(new_words, new_ids)
        return ids

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        n_retained = CACHED_WORDS // 2 if len(self._words) > CACHED_WORDS else None
        is_cacheable = pc.less_equal(pc.binary_length(words), CACHED_WORD_BYTES)
        self._words = pa.concat_arrays(
            [self._words[:n_retained], words.filter(is_cacheable)]
        )
        self._ids = pa.concat_arrays([self._ids[:n_retained], ids.filter(is_cacheable)])


class _LibraryWordEncoder:
    """Encodes words with the ``tokenizers`` library, which is much faster on long strings.

    Adjacent words are concatenated wherever the tokenizer would split them again. The resulting
    ids are mapped back to the words using the byte length of each token.
    """

    def __init__(self, spec: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(spec)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def __call__(self, words: pa.Array) -> pa.Array:
        data, offsets = to_buffers(words)
        required_splits = np.setdiff1d(
            offsets, _find_word_ends(data), assume_unique=True
        )
        chunks = from_buffers(
            data, sorted_union(required_splits, offsets[::_WORDS_PER_STRING]), text=True
        )
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks.to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        token_ends = np.cumsum(self._token_bytes[ids])
        return from_buffers(
            ids, np.searchsorted(token_ends, offsets, side="right") * ID_BYTES
        )


def broadcast_library_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], TextEncoder]:
    """Broadcast a ``tokenizers`` spec and return a function tasks call to get a ``TextEncoder``."""
    spec = json.dumps(read_tokenizer(path))
    return broadcast_with_worker_cache(
        spark, spec, lambda spec: TextEncoder(_LibraryWordEncoder(spec))
    )


def tokenize(
    docs: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add the token ``ids`` of each full text using ``tokenizers``; a null text has no tokens."""
    get_encoder = broadcast_library_encoder(docs.sparkSession, tokenizer_path)
    text = sanitize_text(text_column)
    return with_computed_columns(
        docs, text, "ids binary", lambda texts: [get_encoder().encode(texts)]
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where whitespace or punctuation is guaranteed to end a word."""
    candidates = np.flatnonzero((WHITESPACE | _IS_PUNCTUATION)[data[2:]]) + 2
    last_byte = data[candidates - 1]
    second_last_byte = data[candidates - 2]
    follows_non_space = np.where(
        last_byte < 0x80, last_byte > 0x20, ~_WIDE_SPACE_MARK[second_last_byte]
    )
    return candidates[
        _IS_ALPHANUMERIC[last_byte] | WHITESPACE[data[candidates]] & follows_non_space
    ]


def _interleave(indices: list[np.ndarray], values: list[pa.Array]) -> pa.Array:
    """Merge the ``values`` arrays into one, placing each element at its position in ``indices``."""
    return pa.concat_arrays(values).take(np.argsort(np.concatenate(indices)))
