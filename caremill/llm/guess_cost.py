"""Password strength estimation against an attacker who knows common password patterns.

A value is segmented into dictionary words, dates, repeats, sequences, keyboard walks and
brute-force spans, and dynamic programming finds the minimum-cost segmentation. Costs are measured
in bits (log2 of the guess count), so they are additive. Based on Wheeler, "Low-budget password
strength estimation" (2016). All matchers run in linear time, so long values are not truncated.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from math import inf, log2
from typing import NamedTuple

# Penalty for each additional segment, since the attacker must also guess where it starts.
SEGMENT_PENALTY_BITS = 1.0
MIN_PATTERN_LENGTH = 3
MAX_REPEAT_UNIT_LENGTH = 12

# US keyboard rows as (unshifted, shifted) pairs. Leading spaces align the columns.
_KEYBOARD_LAYOUT = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, col)
    for row, layers in enumerate(_KEYBOARD_LAYOUT)
    for layer in layers
    for col, key in enumerate(layer)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Maps leetspeak substitutions back to the letters they replace.
_LEET_TRANSLATION = str.maketrans("@4310$57", "aaeiosst")

_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_YEAR = r"(?:19|20)\d\d"
_DAY_AND_MONTH = rf"(?:{_DAY}[-./_]?{_MONTH}|{_MONTH}[-./_]?{_DAY})"
_YEARS, _DAYS = 100, 2 * 366
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))", re.ASCII), log2(num_guesses))
    for pattern, num_guesses in [
        (_YEAR, _YEARS),
        (rf"{_YEAR}[-./_]?{_MONTH}[-./_]?{_DAY}", _YEARS * _DAYS),
        (rf"{_DAY_AND_MONTH}[-./_]?(?:{_YEAR}|\d\d)", _YEARS * _DAYS),
    ]
]

# Character sets that a brute-force search tries before falling back to all characters.
_CHARACTER_SETS = (
    string.digits,
    string.digits + "abcdef",
    string.ascii_lowercase,
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
)
_ALPHABETS = [
    *((charset, log2(len(charset))) for charset in _CHARACTER_SETS),
    (None, log2(95)),
]
ALPHABET_CHOICE_BITS = log2(len(_ALPHABETS))


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Estimates guess cost using lowercase word lists, each ranked from most to least likely."""

    def __init__(self, word_lists: Iterable[Iterable[str]]):
        self._bits: dict[str, float] = {}
        for words in word_lists:
            for rank, word in enumerate(words, 2):
                if len(word) >= MIN_PATTERN_LENGTH:
                    self._bits[word] = min(log2(rank), self._bits.get(word, inf))
        self._beginnings = {
            word[:end] for word in self._bits for end in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost in bits, or 0 for an empty string."""
        segments = self.segment(value)
        return sum(segment.bits for segment in segments) + SEGMENT_PENALTY_BITS * max(
            len(segments) - 1, 0
        )

    def segment(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, ordered from left to right."""
        matches_by_end = defaultdict(list)
        for match in chain(
            self._words(value),
            self._repeats(value),
            _match_dates(value),
            _match_sequences(value),
        ):
            matches_by_end[match.end].append(match)

        costs, backpointers = [0.0], [None]
        # For each alphabet, the best start index of a brute-force span ending at the current index.
        starts = [0] * len(_ALPHABETS)
        for end, char in enumerate(value, 1):
            candidates = matches_by_end.pop(end, [])
            for i, (charset, bits_per_char) in enumerate(_ALPHABETS):
                if charset is not None and char not in charset:
                    starts[i] = end
                    continue
                if costs[end - 1] < costs[starts[i]] + bits_per_char * (
                    end - 1 - starts[i]
                ):
                    starts[i] = end - 1
                bits = ALPHABET_CHOICE_BITS + bits_per_char * (end - starts[i])
                candidates.append(Segment("brute_force", starts[i], end, bits))
            best = min(
                candidates,
                key=lambda candidate: costs[candidate.start] + candidate.bits,
            )
            costs.append(costs[best.start] + best.bits + SEGMENT_PENALTY_BITS)
            backpointers.append(best)

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return segments[::-1]

    def _words(self, value: str) -> Iterator[Segment]:
        lowercased = "".join(char.lower()[0] for char in value)
        for variant in dict.fromkeys(
            [lowercased, lowercased.translate(_LEET_TRANSLATION)]
        ):
            for start in range(len(value)):
                end = start + MIN_PATTERN_LENGTH
                while (
                    end <= len(value)
                    and (word := variant[start:end]) in self._beginnings
                ):
                    if word in self._bits:
                        bits = self._bits[word] + _substitution_bits(
                            value[start:end], word
                        )
                        yield Segment("word", start, end, bits)
                    end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for unit_length in range(1, min(MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1):
            for match in re.finditer(rf"(.{{{unit_length}}})\1++", value, re.DOTALL):
                unit = match[1]
                repeat_count = len(match[0]) // unit_length
                if unit not in (unit + unit)[1:-1]:
                    yield Segment(
                        "repeat", *match.span(), self.bits(unit) + log2(repeat_count)
                    )


def _substitution_bits(matched_text: str, word: str) -> int:
    """Count one bit per character that differs from ``word``; an all-caps variant costs one bit."""
    return min(
        sum(a != b for a, b in zip(matched_text, word, strict=True)),
        1 + sum(a != b.upper() for a, b in zip(matched_text, word, strict=True)),
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment("date", *match.span(1), bits + 2 * (not match[1].isdigit()))


def _key_step(a: str, b: str) -> tuple[int, int] | None:
    if a in _KEY_POSITIONS and b in _KEY_POSITIONS:
        step = (
            _KEY_POSITIONS[b][0] - _KEY_POSITIONS[a][0],
            _KEY_POSITIONS[b][1] - _KEY_POSITIONS[a][1],
        )
        return step if step in _ADJACENT_KEY_OFFSETS else None
    return None


def _alphabet_step(a: str, b: str) -> int | None:
    return step if abs(step := ord(b) - ord(a)) == 1 else None


def _match_sequences(value: str) -> Iterator[Segment]:
    yield from _match_step_runs(
        value,
        "keyboard_walk",
        _key_step,
        len(_KEY_POSITIONS),
        len(_ADJACENT_KEY_OFFSETS),
    )
    yield from _match_step_runs(value, "sequence", _alphabet_step, 62, 2)


def _match_step_runs(
    value: str,
    pattern: str,
    step_fn: Callable[[str, str], Hashable],
    num_starts: int,
    num_directions: int,
) -> Iterator[Segment]:
    """Yield runs of characters adjacent under ``step_fn``, and their single-direction subruns."""
    start = 0
    for is_adjacent, run in groupby((step_fn(a, b) for a, b in pairwise(value)), bool):
        subrun_lengths = [len(list(subrun)) for _, subrun in groupby(run)]
        if is_adjacent and len(subrun_lengths) > 1:
            bits = log2(num_starts) + sum(
                log2(num_directions * length) + 1 for length in subrun_lengths
            )
            yield Segment(pattern, start, start + sum(subrun_lengths) + 1, bits)
        for length in subrun_lengths:
            if is_adjacent and length + 1 >= MIN_PATTERN_LENGTH:
                yield Segment(
                    pattern,
                    start,
                    start + length + 1,
                    log2(num_starts * num_directions * length),
                )
            start += length
