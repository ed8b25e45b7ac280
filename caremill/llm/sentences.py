"""Vectorized sentence splitting and term extraction for a batch of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caremill.llm.batches import (
    CHARACTER_START,
    WHITESPACE,
    byte_lookup_table,
    from_buffers,
    sorted_union,
    to_buffers,
)

# Word prefixes of these lengths are also used as terms, so that inflected forms match too.
STEM_LENGTHS = (4, 5, 6, 7, 8)
STEM_MARKER = "-"

_SENTENCE_TERMINATORS = byte_lookup_table(b".!?")
_WORD_BYTES = byte_lookup_table(
    byte for byte in range(256) if byte > 0x7F or chr(byte).isalnum()
)
_NON_WORD_TO_SPACE = np.where(_WORD_BYTES, np.arange(256), ord(" ")).astype(np.uint8)
_UNICODE_PUNCTUATION = "“”„‘’‚«»‹›¿¡…–—·• "


class Sentences:
    """A batch of texts split into sentences and dictionary-encoded words.

    A sentence ends at the end of its text, a line feed, or whitespace after ``.``, ``!`` or ``?``.
    ``text_of`` maps each sentence to its text index. ``sentence_of`` and ``word_code`` map each
    word to its sentence index and dictionary code.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = self._data, self._offsets = to_buffers(texts)
        spaces = np.flatnonzero(WHITESPACE[data])
        ends = (
            spaces[
                (data[spaces] == ord("\n")) | _SENTENCE_TERMINATORS[data[spaces - 1]]
            ]
            + 1
        )
        boundaries = sorted_union(ends, offsets)
        word_lists = pc.ascii_split_whitespace(
            from_buffers(_NON_WORD_TO_SPACE[data], boundaries, text=True)
        )
        words = word_lists.flatten().dictionary_encode()
        self._distinct = pc.utf8_lower(
            pc.utf8_trim(words.dictionary, _UNICODE_PUNCTUATION)
        )

        codes = words.indices.to_numpy()
        is_word = pc.binary_length(self._distinct).to_numpy()[codes] > 0
        segment_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
        has_words = np.bincount(segment_indices, minlength=len(word_lists)) > 0
        self._starts = boundaries[:-1][has_words]
        self._ends = boundaries[1:][has_words]
        self.word_code = codes[is_word]
        self.sentence_of = (np.cumsum(has_words) - 1)[segment_indices]
        self.text_of = np.searchsorted(offsets, self._starts, side="right") - 1

    def terms(self) -> Iterator[pa.Array]:
        """Yield term arrays indexed by word code: whole words, then one per stem length.

        A stem is null if the word is shorter than the stem length.
        """
        words = self._distinct.cast(pa.string())
        yield words
        lengths = pc.utf8_length(words)
        for length in STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(words, 0, length)
            stems = pc.binary_join_element_wise(prefixes, "", STEM_MARKER)
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)

    def occurrences(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and ``vocabulary`` index of each matching term occurrence."""
        matches = []
        for terms in self.terms():
            index = (
                pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[self.word_code]
            )
            matches.append([self.sentence_of[index >= 0], index[index >= 0]])
        return tuple(np.concatenate(matches, axis=1))

    def spans(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the sentences within their texts, in code points."""
        continuation_offsets = np.flatnonzero(~CHARACTER_START[self._data])
        byte_offsets = np.array(
            [self._offsets[self.text_of], self._starts, self._ends]
        )[:, sentence_indices]
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start
