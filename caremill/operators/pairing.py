"""Greedy one-to-one matching in ID order, without generating all candidate pairs.

Each ``taker``, in ID order, is assigned the smallest unassigned ``item`` offered to its group.
Groups that share items form a connected component, called a ``market``. If every group in a market
is offered the same items, as in a single-group market, the n-th taker gets the n-th item.

In any other market, takers and items are split into blocks. Each taker block is matched against the
item blocks in order, using only the items that earlier takers left unassigned. Block pairs on the
same diagonal are independent (a wavefront), so a market needs one pass per block, not per item.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, to_json
from pyspark.sql.types import StructType

from caremill.operators import queues
from caremill.operators.components import with_component
from caremill.operators.joins import lookup_join, union_all
from caremill.operators.ranking import with_row_number
from caremill.scratch import materialize
from caremill.session import run_in_parallel, ship_module_to_executors

ROWS_PER_BLOCK = 200_000

ship_module_to_executors(queues)


def pair_in_order(
    takers_df: DataFrame, offers_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Match each ``taker``, in order, to the smallest unassigned ``item`` offered to its group.

    Each taker must belong to exactly one group, and the offers must be distinct.
    """
    group_id = to_json(struct(*group_keys)).alias("group")
    takers_df, offers_df = takers_df.select(group_id, "taker"), offers_df.select(
        group_id, "item"
    )
    markets_df = materialize(_assign_markets(offers_df))
    takers_df, offers_df = (
        lookup_join(df, markets_df, ["group"], "inner") for df in (takers_df, offers_df)
    )
    ranked_takers_df, ranked_items_df = run_in_parallel(
        takers_df.sparkSession,
        lambda args: with_row_number(*args, within=["market"]),
        [(takers_df, ["taker"]), (offers_df.drop("group").distinct(), ["item"])],
    )
    rank_matches_df = (
        ranked_takers_df.where("is_even")
        .join(ranked_items_df, ["market", "position"])
        .select("taker", "item")
    )
    if markets_df.where("NOT is_even").isEmpty():
        return rank_matches_df
    ranked_offers_df = lookup_join(
        offers_df.select("group", "item"),
        ranked_items_df.where("NOT is_even"),
        ["item"],
        "inner",
    )
    return union_all(
        [
            rank_matches_df,
            *_match_blocks(
                ranked_takers_df.where("NOT is_even"),
                ranked_offers_df,
                rank_matches_df.schema,
            ),
        ]
    )


def _assign_markets(offers_df: DataFrame) -> DataFrame:
    """Assign each group a ``market``, flagged ``is_even`` if all its groups have the same items."""
    items_df = offers_df.groupBy("item").agg(F.min("group").alias("first"))
    joined_df = lookup_join(offers_df, items_df, ["item"], "inner")
    overlaps_df = materialize(joined_df.groupBy("group", "first").count())
    edges_df = overlaps_df.selectExpr("group AS a", "first AS b")
    components_df = with_component(overlaps_df, "group", edges_df).withColumnRenamed(
        "component", "market"
    )
    is_even_sql = (
        "sum(count) = count(DISTINCT group) * sum(count) FILTER (WHERE group = first)"
    )
    markets_df = components_df.groupBy("market").agg(expr(is_even_sql).alias("is_even"))
    return lookup_join(
        components_df.select("group", "market").distinct(), markets_df, ["market"]
    )


def _match_blocks(
    takers_df: DataFrame, offers_df: DataFrame, schema: StructType
) -> list[DataFrame]:
    block = expr(f"(position - 1) div {ROWS_PER_BLOCK}").alias("block")
    unmatched_df = materialize(takers_df.select("market", "group", "taker", block))
    available_df = materialize(offers_df.select("market", "group", "item", block))
    last_diagonal = sum(
        df.agg(F.max("block")).first()[0] or 0 for df in (unmatched_df, available_df)
    )
    match_dfs = []
    for diagonal in range(last_diagonal + 1):
        if match_dfs:
            unmatched_df = materialize(
                unmatched_df.join(match_dfs[-1], "taker", "left_anti")
            )
            available_df = materialize(
                lookup_join(available_df, match_dfs[-1], ["item"], "left_anti")
            )
        aligned_df = available_df.withColumn("block", diagonal - col("block"))
        active_dfs = (
            df.where(col("block").between(0, diagonal))
            for df in (unmatched_df, aligned_df)
        )
        taker_blocks, offer_blocks = (
            df.groupBy("market", "block") for df in active_dfs
        )
        match_dfs.append(
            materialize(
                taker_blocks.cogroup(offer_blocks).applyInArrow(queues.serve, schema)
            )
        )
    return match_dfs
