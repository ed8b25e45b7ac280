"""Strict parsers for string columns. Each returns null for malformed input.

Spark's casts accept padding, partial dates and exponents, so parsers validate the format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    when,
)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse an optionally signed number with an optional fractional part as a double."""
    return when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_month_day_year(text: Column) -> Column:
    """Parse a valid calendar date in M-d-yyyy format, such as 03-01-2024 or 3-1-2024."""
    pattern = r"\A([0-9]{1,2}-[0-9]{1,2})-([0-9]{4})\z"
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$2-$1").try_cast("date")
    )


def trailing_year(text: Column) -> Column:
    """Parse the last four characters as a year if they are all digits."""
    return regexp_substr(text, lit(r"[0-9]{4}\z")).cast("bigint")


# Parser for each supported field type, ordered from narrowest to widest.
FIELD_PARSERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "date": parse_iso_date,
    "string": lambda text: nullif(text, lit("")),
}


def narrowest_type(text: Column) -> Column:
    """Aggregate to the narrowest type that parses all non-null values, defaulting to 'string'."""
    candidate_types = [
        when(bool_and(when(text.isNotNull(), parse(text).isNotNull())), type_name)
        for type_name, parse in FIELD_PARSERS.items()
    ]
    return coalesce(*candidate_types, lit("string"))
