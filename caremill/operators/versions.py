"""Deduplication to the latest version per key, for late, duplicate or out-of-order records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, isnull, struct

from caremill.operators.ranking import first_per_key


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, comparing ``version_columns`` in order with nulls lowest."""
    return first_per_key(
        df, keys, [desc_nulls_last(column) for column in version_columns]
    )


def get_newer_records(
    incoming_df: DataFrame,
    existing_df: DataFrame | None,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the latest incoming record per key, if the key is new or the version is newer.

    Only the key and version columns of ``existing_df`` are read, and only for the incoming keys.
    """
    latest_df = get_latest_versions(incoming_df, keys, version_columns)
    if existing_df is None:
        return latest_df
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*keys).alias("_key")
    existing_versions_df = existing_df.select(
        join_key, struct(*version_columns).alias("_stored")
    ).join(incoming_df.select(join_key).distinct(), "_key", "left_semi")
    return (
        latest_df.select("*", join_key)
        .join(existing_versions_df, "_key", "left")
        .where(isnull("_stored") | (struct(*version_columns) > col("_stored")))
        .drop("_key", "_stored")
    )
