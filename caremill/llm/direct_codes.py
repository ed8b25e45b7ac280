"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro, "DACs: bringing direct access to variable-length codes"
(2013). Level 0 stores the low bits of every value and a continuation bitmap that flags values with
more bits. Their next bits are stored in level 1, and so on. A value's index in the next level is
its rank (the number of set bits before it), computed from one rank directory entry and at most
64 bytes of the bitmap.

Layout, little-endian::

    "DAC1", number of levels (u32)
    for each level: bits per chunk (u32), number of chunks (u32)
    for each level: the packed chunks and, in all levels but the last,
                    the bitmap and the rank at the start of each 512-bit block (u32 each)
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAGIC = b"DAC1"
BLOCK_BITS = 512

_HEADER, _LEVEL = "<4sI", "<II"
_ENTRY_BYTES = 8
_U32 = np.dtype("<u4")


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ``values`` as a DAC. Supports fewer than 2**32 values."""
    values = values.astype(_U32, copy=False)
    widths = choose_widths(values)
    header = [struct.pack(_HEADER, MAGIC, len(widths))]
    body = []
    for level_number, width in enumerate(widths, 1):
        header.append(struct.pack(_LEVEL, width, len(values)))
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 4), 1, width, "little")
        body.append(np.packbits(bits, bitorder="little").tobytes())
        if level_number < len(widths):
            has_more_bits = values >= 1 << width
            bitmap = np.packbits(has_more_bits, bitorder="little")
            byte_ranks = np.concatenate(
                [[0], np.cumsum(np.bitwise_count(bitmap), dtype=np.int64)]
            )
            block_ranks = byte_ranks[:: BLOCK_BITS // 8][: _block_count(len(values))]
            body += [bitmap.tobytes(), block_ranks.astype(_U32).tobytes()]
            values = values.compress(has_more_bits) >> width
    return b"".join(header + body)


def choose_widths(values: np.ndarray) -> list[int]:
    """Find the per-level bit widths that minimize encoded size, using dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    overhead_bits = 1 + 32 / BLOCK_BITS
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        num_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                num_chunks * (high - low + overhead_bits * (high < max_bits)) + size,
                [high - low, *widths],
            )
            for high, (size, widths) in best.items()
        )
    return best[0][1]


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class CodeReader:
    """Random-access reader for a DAC at ``offset``, backed by ``read_at(num_bytes, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0):
        self._read_at = read_at
        magic, num_levels = struct.unpack(_HEADER, read_at(_ENTRY_BYTES, offset))
        if magic != MAGIC:
            raise ValueError(f"There is no directly addressable code at byte {offset}.")
        level_headers = read_at(num_levels * _ENTRY_BYTES, offset + _ENTRY_BYTES)
        chunks_offset = offset + _ENTRY_BYTES + len(level_headers)
        self._levels = []
        for width, count in struct.iter_unpack(_LEVEL, level_headers):
            bitmap_offset = chunks_offset + _bytes(count * width)
            ranks_offset = bitmap_offset + _bytes(count)
            self._levels.append(
                _Level(width, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = ranks_offset + _U32.itemsize * _block_count(count)

    def read(self, start: int, count: int = 1) -> np.ndarray:
        """Read ``count`` values starting at index ``start``, without decoding any others."""
        return self._read_from(0, start, count)

    def _read_from(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._chunks(level, start, count)
        if depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, BLOCK_BITS)
            bitmap = self._read_at(
                _bytes(bit_offset + count), level.bitmap_at + block * BLOCK_BITS // 8
            )
            has_more_bits = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), bitorder="little"
            ).view(bool)
            overflow_indices = np.flatnonzero(
                has_more_bits[bit_offset : bit_offset + count]
            )
            if len(overflow_indices):
                rank_entry = self._read_at(
                    _U32.itemsize, level.ranks_at + _U32.itemsize * block
                )
                rank = int.from_bytes(rank_entry, "little") + int(
                    has_more_bits[:bit_offset].sum()
                )
                values[overflow_indices] |= (
                    self._read_from(depth + 1, rank, len(overflow_indices))
                    << level.width
                )
        return values

    def _chunks(self, level: _Level, start: int, count: int) -> np.ndarray:
        start_byte, start_bit = divmod(start * level.width, 8)
        end_bit = start_bit + count * level.width
        packed = self._read_at(_bytes(end_bit), level.chunks_at + start_byte)
        # Strided view: element n is the 64-bit word at byte n, wide enough for any whole chunk.
        words = np.ndarray(len(packed), "<i8", packed + bytes(8), strides=1)
        bit_offsets = np.arange(start_bit, end_bit, level.width)
        return (
            words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << level.width) - 1
        ).astype(_U32)


def _bytes(num_bits: int) -> int:
    return (num_bits + 7) // 8


def _block_count(num_bits: int) -> int:
    return (num_bits + BLOCK_BITS - 1) // BLOCK_BITS
