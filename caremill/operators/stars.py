"""Partition-local union-find over bounded batches of edges."""

from collections.abc import Iterable, Iterator
from itertools import batched, chain

import pandas as pd

EDGES_AT_ONCE = 200_000


def local_stars(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Convert edges ``(a, b, a_hash, b_hash)`` to star graphs centred on the lowest-hash nodes."""
    edges = chain.from_iterable(
        batch.itertuples(index=False, name=None) for batch in batches
    )
    for chunk in batched(edges, EDGES_AT_ONCE):
        parents: dict[tuple, tuple] = {}
        for a, b, a_hash, b_hash in chunk:
            min_root, max_root = sorted(
                [_root(parents, (a_hash, a)), _root(parents, (b_hash, b))]
            )
            if min_root != max_root:
                parents[max_root] = min_root
        star_edges = [(_root(parents, node)[1], node[1]) for node in parents]
        yield pd.DataFrame(star_edges, columns=["a", "b"])


def _root(parents: dict[tuple, tuple], node: tuple) -> tuple:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
