"""Equi-joins that stay parallel when the join keys are heavily skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from caremill.functions.columns import unique_column_name
from caremill.scratch import materialize
from caremill.session import get_parallelism

TILE_PAIRS = 1_000_000
REPEATS_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, letting Spark split hot and null keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and nothing downstream relies on its partitioning. A table that was just aggregated by
    the same keys breaks that, leaving a hot key in a single task. Adding a hash of the keys to the
    join keys forces dedicated shuffles. Spark still broadcasts a table that it measures as small.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if mismatched := [key for key in keys if df_types[key] != lookup_types[key]]:
        raise TypeError(f"The keys {mismatched} must have the same type on both sides.")
    hash_column = unique_column_name(df, "_key_hash")
    df, lookup_df = (
        side.withColumn(hash_column, xxhash64(*keys)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, [hash_column, *keys], how).drop(hash_column)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tile_pairs: int | None = None,
) -> DataFrame:
    """Perform an inner or left join on keys that may have duplicates on both sides.

    Keys with more than ``tile_pairs`` output rows, by default ``TILE_PAIRS``, are tiled as in
    ``tiled_join``. All other rows, including null and unmatched keys, go through ``lookup_join``,
    which AQE can split.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"The join must be 'inner' or 'left', not {how!r}.")
    tile_pairs = tile_pairs or TILE_PAIRS
    hot_keys_df = materialize(
        _compute_tile_grids(left, right, keys, tile_pairs, least_pairs=tile_pairs)
    )
    if hot_keys_df.isEmpty():
        return lookup_join(left, right, keys, how)
    cold_left, cold_right = (
        lookup_join(side, hot_keys_df, keys, "left_anti") for side in (left, right)
    )
    # The hot keys match nothing here, but keep the right side non-empty so AQE still splits the left.
    cold_right = cold_right.unionByName(
        hot_keys_df.select(*keys), allowMissingColumns=True
    )
    return lookup_join(cold_left, cold_right, keys, how).unionByName(
        _join_tiles(left, right, keys, hot_keys_df)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_pairs: int,
    slice_aggs: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Perform a salted inner join that spreads expensive output rows evenly across tasks.

    A key with duplicates on both sides can have a small input and a huge output, which AQE does not
    detect. Both sides are counted first, and a key with more than ``tile_pairs`` output rows is
    split into a grid of tiles: each row is assigned to one slice of its own side and replicated for
    every slice of the other.

    If ``slice_aggs`` gives an aggregate expression for each side, each tile produces one row with
    its two aggregated slices. Aggregation runs in the join task, which avoids a second shuffle.
    """
    grids_df = _compute_tile_grids(
        left, right, keys, tile_pairs, least_pairs=0, packed=bool(slice_aggs)
    )
    if slice_aggs:
        # Without size statistics, Spark shuffles both sides to join even a tiny grid table.
        grids_df = materialize(grids_df)
    return _join_tiles(left, right, keys, grids_df, slice_aggs)


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    grids_df: DataFrame,
    slice_aggs: tuple[Column, Column] | None = None,
) -> DataFrame:
    tile_keys = [*keys, "_left_slice", "_right_slice"]
    num_partitions = get_parallelism(left.sparkSession)
    left_tiles = _salt_and_replicate(
        left, grids_df, keys, "_left", "_right"
    ).repartition(num_partitions, *tile_keys)
    right_tiles = _salt_and_replicate(
        right, grids_df, keys, "_right", "_left"
    ).repartition(num_partitions, *tile_keys)
    if slice_aggs:
        left_tiles = left_tiles.groupBy(tile_keys).agg(slice_aggs[0])
        right_tiles = right_tiles.groupBy(tile_keys).agg(slice_aggs[1])
    return left_tiles.join(right_tiles, tile_keys).drop("_left_slice", "_right_slice")


def _compute_tile_grids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_pairs: int,
    least_pairs: int,
    packed: bool = False,
) -> DataFrame:
    """Compute the number of slices per side for keys with more than ``least_pairs`` output rows.

    Square tiles minimise replication. Spark cannot split the right side of a left join, so
    unmatched right keys are included. With ``packed`` (aggregated) tiles they are excluded, and the
    slice size is capped at the side length of a square tile.
    """
    left_counts = left.groupBy(*keys).agg(count("*").cast("double").alias("_left"))
    right_counts = right.groupBy(*keys).agg(count("*").cast("double").alias("_right"))

    def count_slices(side: str, other_side: str) -> Column:
        side_length = lit(tile_pairs**0.5)
        other_slice_size = side_length if packed else least(other_side, side_length)
        return ceil(col(side) * other_slice_size / tile_pairs).alias(f"{side}_slices")

    return (
        right_counts.dropna()
        .join(left_counts, list(keys), "inner" if packed else "left")
        .fillna({"_left": 1})
        .where(col("_left") * col("_right") > least_pairs)
        .select(*keys, count_slices("_left", "_right"), count_slices("_right", "_left"))
    )


def _salt_and_replicate(
    df: DataFrame, grids_df: DataFrame, keys: Sequence[str], side: str, other_side: str
) -> DataFrame:
    """Salt each row whose key has a grid, and replicate it for every slice of the other side.

    The salt includes the input partition ID, which spreads out identical rows and, unlike a random
    number, is deterministic across task retries.
    """
    salted_df = df.withColumn("_salt", xxhash64(*df.columns, spark_partition_id()))
    return lookup_join(salted_df, grids_df, keys, "inner").select(
        *df.columns,
        pmod("_salt", col(f"{side}_slices")).alias(f"{side}_slice"),
        explode(sequence(lit(0), col(f"{other_side}_slices") - 1)).alias(
            f"{other_side}_slice"
        ),
    )


def repeat_rows(df: DataFrame, count_column: str, key: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, which must be at least 1.

    The copies are generated in chunks, partitioned across the cluster by ``key`` and chunk.
    """
    remaining = sequence(
        col(count_column), lit(1).cast("bigint"), lit(-REPEATS_PER_CHUNK)
    )
    chunks_df = df.withColumn(count_column, explode(remaining)).repartition(
        key, count_column
    )
    repeats = array_repeat(
        lit(0), least(count_column, lit(REPEATS_PER_CHUNK)).cast("int")
    )
    return chunks_df.withColumn(count_column, explode(repeats)).drop(count_column)
