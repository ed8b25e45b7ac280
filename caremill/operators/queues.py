"""Greedy matching of one bounded block of takers to one bounded block of offers within a task."""

from collections import defaultdict

import pyarrow as pa


def serve(takers: pa.Table, offers: pa.Table) -> pa.Table:
    """Assign each ``taker``, in order, the smallest available ``item`` offered to its ``group``."""
    items_by_group = defaultdict(list)
    taker_by_item = {}
    for offer in (
        offers.sort_by([("item", "descending")]).select(["group", "item"]).to_pylist()
    ):
        items_by_group[offer["group"]].append(offer["item"])
    for row in takers.sort_by("taker").select(["group", "taker"]).to_pylist():
        stack = items_by_group[row["group"]]
        while stack and stack[-1] in taker_by_item:
            stack.pop()
        if stack:
            taker_by_item[stack.pop()] = row["taker"]
    schema = pa.schema({"taker": takers["taker"].type, "item": offers["item"].type})
    return pa.table([list(taker_by_item.values()), list(taker_by_item)], schema=schema)
