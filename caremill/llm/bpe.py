"""Byte-level BPE encoding and decoding using the vocabulary and merges from a tokenizer file.

Each task deduplicates the words in a slice of texts and encodes the uncached ones in a single trie
traversal. No shuffle is required, and only the vocabulary is broadcast.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import pre_tokenizers

from caremill.functions.columns import column
from caremill.llm.batches import (
    from_buffers,
    broadcast_with_worker_cache,
    to_buffers,
    sanitize_text,
    with_computed_columns,
)
from caremill.llm.tokens import ID_BYTES, ID_TYPE, TextEncoder, pack_ids, read_tokenizer
from caremill.llm.word_trie import MergeTable

# Pre-tokenization pattern that byte-level tokenizers apply before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Unicode versions classify letters differently from this code point on, so defer to `tokenizers`.
_FIRST_UNSTABLE_CHAR = "\u0530"

# Bytes that map to themselves in a tokenizer file; the rest map to code points from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

_UNSUPPORTED_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def encode(
    docs_df: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each full text's token IDs, in the ``tokens`` binary format.

    Special tokens that appear in the text map to their own IDs, but none are inserted. Null or
    empty text produces no IDs. Rows are encoded independently, including duplicates, and an empty
    input produces an empty output.
    """
    config = read_tokenizer(tokenizer_path)
    model = config["model"]
    vocabulary = config["model"]["vocab"]
    if any(map(model.get, _UNSUPPORTED_OPTIONS)) or any(
        token["single_word"] for token in config["added_tokens"]
    ):
        raise ValueError(f"{tokenizer_path} uses options beyond plain merges.")
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    tables = (
        [vocabulary[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)],
        [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merge_pairs
        ],
    )
    special_tokens = {
        token["content"]: pack_ids([token["id"]]) for token in config["added_tokens"]
    }

    def build_encoder(tables: tuple) -> TextEncoder:
        return TextEncoder(partial(_encode_words, MergeTable(*tables), special_tokens))

    get_encoder = broadcast_with_worker_cache(
        docs_df.sparkSession, tables, build_encoder
    )
    text = sanitize_text(text_column)
    return with_computed_columns(
        docs_df, text, "ids binary", lambda texts: [get_encoder().encode(texts)]
    )


def decode(
    df: DataFrame, tokenizer_path: str | None = None, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each row's token IDs, including special tokens.

    Null or empty IDs decode to an empty string. Out-of-vocabulary IDs are skipped. Invalid UTF-8,
    such as a sequence truncated mid-character, is replaced with U+FFFD.
    """
    config = read_tokenizer(tokenizer_path)
    bytes_by_id = {
        added_token["id"]: added_token["content"].encode()
        for added_token in config["added_tokens"]
    }
    for token, token_id in config["model"]["vocab"].items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = bytes(map(_CHAR_TO_BYTE.get, token))
    # Out-of-range IDs are clamped to an extra, empty entry at the end.
    lookup_table = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
    ]
    get_vocabulary = broadcast_with_worker_cache(
        df.sparkSession, lookup_table, partial(pa.array, type=pa.large_binary())
    )

    def decode_batch(ids: pa.Array) -> list:
        data, offsets = to_buffers(ids)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"Ids must take {ID_BYTES} bytes each.")
        clamped_ids = np.minimum(data.view(ID_TYPE), len(get_vocabulary()) - 1)
        token_bytes, token_offsets = to_buffers(get_vocabulary().take(clamped_ids))
        texts = from_buffers(token_bytes, token_offsets[offsets // ID_BYTES])
        return [[text.decode(errors="replace") for text in texts.to_pylist()]]

    return with_computed_columns(
        df, coalesce(column(ids_column), lit(b"")), "decoded string", decode_batch
    )


def _encode_words(
    merges: MergeTable, special: dict[str, bytes], words: pa.Array
) -> pa.Array:
    """Encode each word as packed IDs. Words may contain punctuation, digits and special tokens."""
    pattern = regex.compile(SPLIT_PATTERN)
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    longest_first = sorted(special, key=len, reverse=True)
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
    )

    def pre_tokenize(word: str) -> list[str]:
        if word.isascii() or max(word) < _FIRST_UNSTABLE_CHAR:
            return pattern.findall(word)
        return [
            word[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(word)
        ]

    def pre_tokenize_with_special(word: str) -> list[str]:
        segments = special_pattern.split(word)
        return [
            piece
            for s in segments
            for piece in ([s] if s in special else pre_tokenize(s))
        ]

    word_strings = words.to_numpy(zero_copy_only=False)
    split_words = list(
        map(
            (
                pre_tokenize_with_special
                if special_pattern.search(" ".join(word_strings))
                else pre_tokenize
            ),
            word_strings,
        )
    )
    regular_pieces = {
        piece.encode()
        for pieces in split_words
        for piece in pieces
        if piece not in special
    }
    ids_by_piece = {
        piece.decode(): pack_ids(ids) for piece, ids in merges.encode(regular_pieces)
    } | special
    return pa.array(
        [b"".join(map(ids_by_piece.get, pieces)) for pieces in split_words],
        pa.large_binary(),
    )
