"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import json
from collections.abc import Hashable, Iterable
from functools import cache


@cache
def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict[Hashable, set]:
    """Map each node to its connected component, which includes the node itself."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def greedy_pairs(candidates: Iterable[tuple]) -> list[tuple]:
    """Greedily select one-to-one matches in sorted order. Each candidate ends with its two IDs."""
    matched_left = set()
    matched_right = set()
    matches = []
    for candidate in sorted(candidates):
        left_id, right_id = candidate[-2:]
        if left_id not in matched_left and right_id not in matched_right:
            matched_left.add(left_id)
            matched_right.add(right_id)
            matches.append(candidate)
    return matches


def parse_json_objects(text: str) -> list[dict] | None:
    """Parse a JSON array of objects or concatenated JSON objects. Return None for any other input."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    decoder, remaining, values = (
        json.JSONDecoder(parse_constant=reject_constant),
        text.strip(),
        [],
    )
    try:
        if remaining.startswith("["):
            values, remaining = decoder.decode(remaining), ""
        while remaining:
            value, end = decoder.raw_decode(remaining)
            values.append(value)
            remaining = remaining[end:].lstrip()
    except ValueError:
        return None
    return values if all(isinstance(value, dict) for value in values) else None
