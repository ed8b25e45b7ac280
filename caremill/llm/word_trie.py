"""Byte-pair encoding of many words in one depth-first traversal of their trie.

Dropping the last token of an encoding leaves the encoding of the remaining bytes. The last token of
each prefix therefore determines every encoding, and words that share a prefix share those states.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import inf

MAX_CACHED_PAIRS = 300_000

_NO_MERGE = -1


class WordTrie:
    """A radix trie. Unbranched paths are compressed, so a very long word is a single node.

    Each node is a tuple of its full prefix and its children, keyed by their next byte.
    """

    def __init__(self, words: Iterable[bytes]):
        self._root: dict[int, tuple[bytes, dict]] = {}
        for word in words:
            self._insert(word)

    def _insert(self, word: bytes) -> None:
        children, depth = self._root, 0
        while depth < len(word):
            byte = word[depth]
            prefix, next_children = node = children.setdefault(byte, (word, {}))
            if not word.startswith(prefix):
                while depth < len(word) and word[depth] == prefix[depth]:
                    depth += 1
                prefix, next_children = children[byte] = (
                    prefix[:depth],
                    {prefix[depth]: node},
                )
            children, depth = next_children, len(prefix)

    def depth_first(self) -> Iterator[tuple[int, bytes]]:
        """Yield ``(parent prefix length, prefix)`` for each node in depth-first order."""
        stack = [(0, node) for node in self._root.values()]
        while stack:
            depth, (prefix, children) = stack.pop()
            yield depth, prefix
            if children:
                stack += [(len(prefix), node) for node in children.values()]


class MergeTable:
    """A BPE encoder built from byte tokens and ``(left, right, merged)`` rules in rank order."""

    def __init__(self, byte_tokens: Sequence[int], merges: Iterable[Sequence[int]]):
        self._byte_tokens = byte_tokens
        self._length = dict.fromkeys(byte_tokens, 1)
        self._merged: dict[int, int] = {}
        self._rank: dict[int, int] = {}
        self._right_part: dict[int, int] = {}
        self._crossings: dict[int, int] = {}
        for rank, (left, right, merged) in enumerate(merges):
            if (
                merged in self._length
                or left not in self._length
                or right not in self._length
            ):
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones."
                )
            self._length[merged] = self._length[left] + self._length[right]
            self._merged[left << 32 | right] = merged
            self._rank[merged], self._right_part[merged] = rank, right

    def encode(self, words: set[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield ``(word, tokens)`` for each non-empty word in ``words``."""
        token_lengths = self._length
        merge_cache = self._crossings
        # last_tokens[n] is the last token of the first n bytes on the current path.
        last_tokens = [_NO_MERGE]
        for depth, prefix in WordTrie(words).depth_first():
            del last_tokens[depth + 1 :]
            for end, byte in enumerate(prefix[depth:], depth + 1):
                token, start = self._byte_tokens[byte], end - 1
                while start:
                    merged = merge_cache.get(last_tokens[start] << 32 | token)
                    if merged is None:
                        merged = self._first_crossing(last_tokens[start], token)
                    if merged == _NO_MERGE:
                        break
                    token, start = merged, end - token_lengths[merged]
                last_tokens.append(token)
            if prefix in words:
                tokens, end = [], len(prefix)
                while end:
                    tokens.append(last_tokens[end])
                    end -= token_lengths[last_tokens[end]]
                yield prefix, tokens[::-1]

    def _first_crossing(self, prev_token: int, token: int) -> int:
        """Find and cache the first merge across the boundary between ``prev_token`` and ``token``.

        ``token`` is the final token, and ``prev_token`` ends the encoding of the preceding bytes on
        their own. As ``prev_token`` is built, its rightmost token grows from a single byte through
        successively longer suffixes. ``token`` merges with the earliest suffix for which that merge
        outranks the one that would consume the suffix. Returns ``_NO_MERGE`` if there is none.
        """
        first_merge = _NO_MERGE
        suffix = prev_token
        consumed_rank = inf
        while suffix is not None:
            merged = self._merged.get(suffix << 32 | token)
            if merged is not None and self._rank[merged] < consumed_rank:
                first_merge = merged
            suffix, consumed_rank = self._right_part.get(suffix), self._rank.get(suffix)
        if len(self._crossings) >= MAX_CACHED_PAIRS:
            self._crossings.clear()
        self._crossings[prev_token << 32 | token] = first_merge
        return first_merge
