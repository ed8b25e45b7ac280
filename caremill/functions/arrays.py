"""Helpers for searching array columns without exploding them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    coalesce,
    get,
    lit,
    nullifzero,
    try_element_at,
)


def has_element(array: Column | str, value: Column) -> Column:
    """Check whether ``array`` contains ``value``. Nulls never match; the result is never null."""
    return coalesce(array_contains(array, value), lit(False))


def select_preferred_element(
    array: Column, field: str, preferred_values: Sequence[str]
) -> Column:
    """Return the struct whose ``field`` appears earliest in ``preferred_values``.

    Ties are broken by array order. Falls back to the first struct if none match, and returns null
    for an empty array.
    """
    positions = [
        nullifzero(array_position(array[field], value)) for value in preferred_values
    ]
    return try_element_at(array, coalesce(*positions, lit(1)).cast("int"))


def first_with_children(array: Column, children_field: str) -> Column:
    """Return the first struct with a non-empty ``children_field`` array, or null if none exists."""
    return get(
        F.filter(array, lambda element: array_size(element[children_field]) > 0), 0
    )
