"""Vectorized text metrics, each computed lazily for a whole batch of texts and then cached."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caremill.llm.batches import (
    CHARACTER_START,
    WHITESPACE,
    byte_lookup_table,
    to_buffers,
)

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")


class _Parts(NamedTuple):
    """Dictionary-encoded words or lines, in their original order.

    For each element, ``owner`` is the index of its text and ``code`` is its index in ``distinct``.
    """

    owner: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, lists: pa.ListArray) -> "_Parts":
        """Flatten and dictionary-encode ``lists``, dropping blank elements."""
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[
                codes
            ]
            > 0
        )
        text_indices = pc.list_parent_indices(lists).to_numpy()
        return cls(text_indices[is_non_blank], codes[is_non_blank], encoded.dictionary)

    def where(self, mask: np.ndarray) -> "_Parts":
        part_mask = mask[self.owner]
        new_indices = np.cumsum(mask) - 1
        return _Parts(
            new_indices[self.owner[part_mask]], self.code[part_mask], self.distinct
        )


class TextMeasures:
    """Metrics for a batch of texts, each an array with one element per text.

    Words are split on ASCII whitespace, and lines on LF.
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts

    def where(self, mask: np.ndarray) -> "TextMeasures":
        """Return the metrics of the texts selected by ``mask``, reusing any cached results."""
        subset = TextMeasures(self._texts.filter(mask))
        for name, cached in vars(self).items():
            if name != "_texts":
                vars(subset)[name] = (
                    cached.where(mask) if isinstance(cached, _Parts) else cached[mask]
                )
        return subset

    @cached_property
    def n_words(self) -> np.ndarray:
        data, offsets = to_buffers(self._texts)
        is_space = WHITESPACE[data]
        follows_boundary = np.concatenate([[True], is_space])
        follows_boundary[offsets] = True
        return np.diff(
            np.searchsorted(np.flatnonzero(follows_boundary[:-1] & ~is_space), offsets)
        )

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in code points."""
        n_excluded_bytes = self._count_bytes(WHITESPACE | ~CHARACTER_START)
        return pc.binary_length(self._texts).to_numpy() - n_excluded_bytes

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count_bytes(_SYMBOLS)

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        return self._count_matching(self._words, r"\pL")

    @cached_property
    def n_capital_words(self) -> np.ndarray:
        words = self._words
        return self._tally(
            words.owner[np.asarray(pc.utf8_is_upper(words.distinct))[words.code]]
        )

    @cached_property
    def n_echo_words(self) -> np.ndarray:
        """Number of words identical to the preceding word."""
        text_indices, codes, _ = self._words
        return self._tally(
            text_indices[1:][
                (codes[1:] == codes[:-1]) & (text_indices[1:] == text_indices[:-1])
            ]
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a trigram that occurs more than once in the text."""
        text_indices, codes, dictionary = self._words
        starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
        ngram_ids = text_indices[starts]
        # A trigram can only repeat if its prefix does, so prune the candidates after each word.
        for step in range(3):
            ngram_keys = pa.array(
                ngram_ids.astype(np.int64) * len(dictionary) + codes[starts + step]
            )
            ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy()
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        is_covered = np.zeros(len(text_indices), bool)
        is_covered[starts[:, None] + np.arange(3)] = True
        return self._tally(text_indices[is_covered])

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return self._tally(self._lines.owner)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        text_indices, codes, dictionary = self._lines
        _, first_occurrences = np.unique(
            text_indices * len(dictionary) + codes, return_index=True
        )
        return self.n_lines - self._tally(text_indices[first_occurrences])

    @cached_property
    def n_bullet_lines(self) -> np.ndarray:
        return self._count_matching(self._lines, r"^\s*[-*•‣◦]\s")

    @cached_property
    def n_ellipsis_lines(self) -> np.ndarray:
        return self._count_matching(self._lines, r"(\.\.\.|…)\s*$")

    @cached_property
    def _words(self) -> _Parts:
        return _Parts.of(pc.ascii_split_whitespace(self._texts))

    @cached_property
    def _lines(self) -> _Parts:
        return _Parts.of(pc.split_pattern(self._texts, "\n"))

    def _tally(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self._texts))

    def _count_bytes(self, lookup_table: np.ndarray) -> np.ndarray:
        data, offsets = to_buffers(self._texts)
        return np.diff(np.searchsorted(np.flatnonzero(lookup_table[data]), offsets))

    def _count_matching(self, parts: _Parts, pattern: str) -> np.ndarray:
        matches = np.asarray(pc.match_substring_regex(parts.distinct, pattern))
        return self._tally(parts.owner[matches[parts.code]])
