"""Helpers for safely referencing and naming columns in DataFrames with arbitrary schemas."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded_names = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded_names]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
