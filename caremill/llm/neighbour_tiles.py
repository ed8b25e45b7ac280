"""Top-k inner product search between two blocks of vectors, pruned with int8-quantised tiles."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

QUERY_TILE = 128
CANDIDATE_TILE = 4096
COMPONENTS_AT_ONCE = 2**20

_LEVELS = 127
# Relative tolerance added to each error bound; far larger than any float64 rounding error.
_ROUNDING = 1e-9


class QuantizedTile(NamedTuple):
    """Vectors as ``scale * codes`` plus a residual, with upper bounds on the norms of both."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantizedTile:
    max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
    scaled = vectors / max_abs[:, None] * _LEVELS
    codes = np.rint(scaled).astype(np.int8)
    scale = max_abs / _LEVELS
    norm = np.linalg.norm(scaled, axis=1) * scale
    error = np.linalg.norm(scaled - codes, axis=1) * scale + _ROUNDING * norm
    return QuantizedTile(ids, vectors, codes, scale, norm + error, error)


def inner_product_bounds(
    queries: QuantizedTile, candidates: QuantizedTile
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of lower and upper bounds on the true inner products.

    By Cauchy-Schwarz, the error of the quantised product is at most the sum of each side's norm
    times the other side's residual norm.
    """
    # BLAS has no integer matmul, so use a float type that represents these integer sums exactly.
    dtype = np.float32 if queries.codes.shape[1] * _LEVELS**2 < 2**24 else np.float64
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimate = products * queries.scale[:, None] * candidates.scale
    margin = (
        np.c_[queries.length, queries.error]
        @ np.c_[candidates.error, candidates.length].T
    )
    return estimate - margin, estimate + margin


def search(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """Yield each query id with its top ``k`` ``(score, negated id)`` pairs, excluding its own id."""
    ids, vectors = _drop_excess_duplicates(ids, vectors, k + 1)
    candidate_tiles = list(_iter_tiles(ids, vectors, CANDIDATE_TILE))
    for query_tile in _iter_tiles(query_ids, queries, QUERY_TILE):
        heaps: list[list] = [[] for _ in query_tile.ids]
        for candidates in candidate_tiles:
            thresholds = np.array(
                [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
            )
            for query_idx, score, candidate_id in _prune_and_score(
                query_tile, candidates, thresholds, k
            ):
                push = (
                    heapq.heappush if len(heaps[query_idx]) < k else heapq.heappushpop
                )
                push(heaps[query_idx], (score, -candidate_id))
        yield from zip(query_tile.ids.tolist(), heaps, strict=True)


def _prune_and_score(
    queries: QuantizedTile, candidates: QuantizedTile, thresholds: np.ndarray, k: int
) -> Iterator[tuple[int, float, int]]:
    """Yield ``(query index, exact score, candidate id)`` for pairs that could be in the top k."""
    lower, upper = inner_product_bounds(queries, candidates)
    is_not_self = queries.ids[:, None] != candidates.ids
    if len(candidates.ids) > k and np.isinf(thresholds).any():
        kth_lower_bound = np.partition(
            np.where(is_not_self, lower, -np.inf), -k, axis=1
        )[:, -k]
        thresholds = np.maximum(thresholds, kth_lower_bound)
    rows, columns = np.nonzero((upper >= thresholds[:, None]) & is_not_self)
    batch_size = max(1, COMPONENTS_AT_ONCE // queries.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        row = rows[start : start + batch_size]
        col = columns[start : start + batch_size]
        terms = queries.vectors[row].astype(np.float64) * candidates.vectors[col]
        # cumsum has a fixed summation order, so identical vectors get identical scores in any tile.
        scores = np.cumsum(terms, axis=1)[:, -1]
        yield from zip(
            row.tolist(), scores.tolist(), candidates.ids[col].tolist(), strict=True
        )


def _iter_tiles(
    ids: np.ndarray, vectors: np.ndarray, size: int
) -> Iterator[QuantizedTile]:
    for start in range(0, len(ids), size):
        yield quantise(ids[start : start + size], vectors[start : start + size])


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` smallest ids per distinct vector; the rest always lose the tie-break."""
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    rank_in_group = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    keep_idx = np.sort(order[rank_in_group < max_copies])
    return ids[keep_idx], vectors[keep_idx]
