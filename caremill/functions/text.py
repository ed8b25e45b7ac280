"""Column expressions for normalizing, categorizing and comparing strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    split,
    upper,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a diagnosis or condition code for comparison."""
    return upper(strip(code))


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name, returning null if it is blank."""
    return nullif(lower(strip(name)), lit(""))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def path_segment(path: Column | str, index: int) -> Column:
    """Return the segment of a slash-separated path at 0-based ``index``, or null if absent."""
    return get(split(path, "/"), index)


def map_to_category(
    value: Column, categories: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first category containing ``value``, or ``default`` if it is null or unmapped."""
    cases = [
        when(value.isin(*values), label)
        for label, values in categories.items()
        if values
    ]
    return coalesce(*cases, lit(default))


def name_similarity(reference_name: Column | str, input_name: Column | str) -> Column:
    """Return 1 minus the Levenshtein distance normalized by the length of ``reference_name``.

    Identical names score 1. The score is asymmetric and has no lower bound.
    """
    return 1 - levenshtein(reference_name, input_name) / greatest(
        length(reference_name), lit(1)
    )
