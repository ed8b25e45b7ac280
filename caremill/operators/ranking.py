"""Per-key ranking, row numbering and pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from caremill.functions.columns import unique_column_name
from caremill.scratch import materialize

Order = Sequence[Column | str]

MAX_LEADING_ROWS = 10_000


def nth_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the ``n``-th row per key, sorted by ``order_by``. Null keys form their own group.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each task
    shuffles at most ``n`` rows per key regardless of skew. This applies for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    rank_column = unique_column_name(df, "_rank")
    return (
        df.withColumn(rank_column, rank).where(col(rank_column) == n).drop(rank_column)
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Each task shuffles one row per key."""
    return nth_per_key(df, keys, order_by, 1)


def with_row_number(
    df: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``position``, globally or within each group of non-null keys.

    A window would sort a whole group in one task. Instead, the rows are range-partitioned and
    numbered in parallel, and each partition is offset by the number of rows before it.
    """
    # The input partition ID is the last range key, so even identical rows can span partitions.
    sorted_df = materialize(
        df.withColumn("_range", spark_partition_id())
        .repartitionByRange(*within, *order_by, "_range")
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_range")
    )
    offsets_df = (
        sorted_df.groupBy(*within, "_range")
        .agg(count("*").alias("_rows"), F.max("_slot").alias("_last"))
        .select(*within, "_range", (cumulative_count - col("_last")).alias("_shift"))
    )
    if not within:
        # Small enough to broadcast: one row per shuffle partition.
        offsets_df = broadcast(offsets_df)
    position = (col("_slot") + col("_shift")).alias("position")
    return sorted_df.join(offsets_df, [*within, "_range"]).select(*df.columns, position)


def offset_page(
    df: DataFrame, order_by: Order, size: int, offset: int = 0
) -> DataFrame:
    """Return ``size`` rows after skipping the first ``offset``, with their global ``position``.

    Each task keeps only its top ``offset + size`` rows. With a large offset, that would overload
    the single task that merges them, so the rows are numbered in parallel instead.
    """
    if offset + size > MAX_LEADING_ROWS:
        page_df = with_row_number(df, order_by).where(
            col("position").between(offset + 1, offset + size)
        )
        return page_df.select("position", *df.columns).orderBy("position")
    position = (
        row_number().over(Window.orderBy(*order_by)).cast("bigint").alias("position")
    )
    top_df = df.orderBy(*order_by).limit(offset + size)
    return top_df.select(position, "*").where(col("position") > offset)
