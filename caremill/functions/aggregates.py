"""Aggregate and ratio expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_set,
    nullifzero,
    size,
    sort_array,
    when,
)


def concat_distinct(value: Column | str, separator: str) -> Column:
    """Aggregate distinct non-null values into a sorted, delimited string, or null if none exist.

    Values are deduplicated before the shuffle, so a group's buffer is bounded by its output size.
    """
    distinct_values = collect_set(value)
    return when(
        size(distinct_values) > 0, array_join(sort_array(distinct_values), separator)
    )


def weighted_count(condition: Column, weight_column: str) -> Column:
    """Sum ``weight_column`` over the rows that match ``condition``."""
    return F.sum(when(condition, col(weight_column)).otherwise(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, or null if ``denominator`` is 0.

    Rounds half up to two decimals using integer arithmetic, as doubles do not round ties reliably.
    """
    basis_points = call_function(
        "div", numerator * 20000 + denominator, nullifzero(denominator * 2)
    )
    return basis_points / 100
