from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import (
    collect_list,
    desc,
    desc_nulls_last,
    explode,
    spark_partition_id,
)

from caremill.operators import joins, pairing, ranking, stars
from caremill.operators.components import connected_components
from caremill.operators.ranking import nth_per_key, offset_page, with_row_number
from caremill.operators.time_tree import TimeTree
from caremill.operators.versions import get_newer_records
from tests import brute_force
from tests.support import assert_rows_equal, executed_plan, make_df, to_tuples


def get_max_partition_size(df) -> int:
    return max(
        Counter(
            partition_id
            for (partition_id,) in to_tuples(df.select(spark_partition_id()))
        ).values()
    )


def test_nth_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("nullif(id % 2, 0) AS key", "id")
    result_df = nth_per_key(df, ["key"], [desc("id")], 2)
    assert_rows_equal(result_df, [(None, 96), (1, 97)])
    assert "row_number(), 2, Partial" in executed_plan(result_df)


def test_row_numbers_are_consecutive_for_duplicate_rows(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 7, nullif(id % 50, 0)) AS value")
    numbered = sorted(
        to_tuples(with_row_number(df, [desc_nulls_last("value")])), key=lambda r: r[1]
    )
    assert [row_number for _, row_number in numbered] == list(range(1, 3001))
    assert all((a or 0) >= (b or 0) for (a, _), (b, _) in pairwise(numbered))


def test_row_numbers_restart_in_each_group(spark):
    df = spark.range(1000).selectExpr("if(id < 900, 0, id DIV 10) AS key", "id")
    expected = [
        (0, n, n + 1) if n < 900 else (n // 10, n, n % 10 + 1) for n in range(1000)
    ]
    assert_rows_equal(with_row_number(df, ["id"], within=["key"]), expected)


@pytest.mark.parametrize("leading_rows", [1, 100])
def test_offset_page_returns_partial_last_page(spark, monkeypatch, leading_rows):
    monkeypatch.setattr(ranking, "MAX_LEADING_ROWS", leading_rows)
    assert_rows_equal(
        offset_page(spark.range(3), [desc("id")], size=2, offset=2), [(3, 0)]
    )


def test_lookup_join_enables_skew_optimization_against_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 50_000, 1, 8).selectExpr("if(id % 50 = 0, id, 1) AS key", "id")
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in executed_plan(df.join(counts_df, "key", "left"))
    assert "skew=true" in executed_plan(joins.lookup_join(df, counts_df, ["key"]))


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.lookup_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("tile_pairs", [9, 100])
def test_many_to_many_join_matches_standard_join(spark, monkeypatch, how, tile_pairs):
    monkeypatch.setattr(joins, "TILE_PAIRS", tile_pairs)
    left_rows = (
        [(1, n) for n in range(30)] + [(2, 0), (3, 0), (None, 0)] + [(4, 0)] * 20
    )
    right_rows = (
        [(1, 0)] * 30
        + [(2, n) for n in range(40)]
        + [(4, 1), (None, 0)]
        + [(5, 0)] * 20
    )
    left = make_df(spark, "key int, a int", left_rows)
    right = make_df(spark, "key int, b int", right_rows)
    assert_rows_equal(
        joins.many_to_many_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_matched_unmatched_and_null_skewed_keys_span_multiple_partitions(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_PAIRS", 10_000)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key_expr = "CASE WHEN id < 300 THEN 1L WHEN id % 2 = 0 THEN 2L END AS key"
    left = spark.range(0, 100_000, 1, 8).selectExpr(key_expr, "id")
    right = spark.range(300).selectExpr("1 + id DIV 300 AS key", "id AS other")
    joined_df = joins.many_to_many_join(left, right, ["key"], "left").withColumn(
        "task", spark_partition_id()
    )
    partitions_per_key = Counter(
        key for key, _ in set(to_tuples(joined_df.toArrow().select(["key", "task"])))
    )
    assert (
        partitions_per_key.keys() == {1, 2, None}
        and min(partitions_per_key.values()) >= 3
    )


def test_tiled_join_bounds_array_size_when_one_side_has_single_row(spark):
    left = make_df(spark, "key int, ask int", [(1, 0), (2, 0), (None, 0)])
    right = make_df(
        spark, "key int, value int", [(1, n % 300) for n in range(400)] + [(None, 0)]
    )
    aggregations = collect_list("ask").alias("asks"), collect_list("value").alias(
        "values"
    )
    tiles = to_tuples(joins.tiled_join(left, right, ["key"], 50**2, aggregations))
    assert [(key, left_values) for key, left_values, _ in tiles] == [(1, [0])] * 8
    assert max(len(values) for *_, values in tiles) < 100
    assert sorted(n for *_, values in tiles for n in values) == sorted(
        n % 300 for n in range(400)
    )


def test_tiled_join_distributes_single_key_across_partitions(spark):
    df = spark.range(300).selectExpr("id DIV 300 AS key", "id")
    pairs_df = joins.tiled_join(df, df.toDF("key", "other"), ["key"], tile_pairs=900)
    assert get_max_partition_size(pairs_df) < 300 * 300 / 3


def test_repeat_rows_handles_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(joins, "REPEATS_PER_CHUNK", 3)
    df = make_df(spark, "key int, times bigint", [(n, n) for n in (1, 3, 4, 7)])
    assert_rows_equal(
        joins.repeat_rows(df, "times", "key"),
        [(n,) for n in (1, 3, 4, 7) for _ in range(n)],
    )


@pytest.mark.parametrize("edges_at_once", [3, 1000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, edges_at_once
):
    monkeypatch.setattr(stars, "EDGES_AT_ONCE", edges_at_once)
    rng = Random(1)
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        *(tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)),
    ]
    labels = dict(
        to_tuples(
            connected_components(make_df(spark, "a int, b int", [*edges, (5000, 5000)]))
        )
    )
    expected = brute_force.groups({node for edge in edges for node in edge}, edges)
    assert {
        n: {m for m in labels if labels[m] == labels[n]} for n in labels
    } == expected
    assert all(label in expected[node] for node, label in labels.items())


def test_connected_components_is_empty_without_edges(spark):
    assert_rows_equal(connected_components(make_df(spark, "a int, b int", [])), [])


def test_get_newer_records_returns_only_new_keys_and_higher_versions(spark):
    schema = "key int, version int"
    stored_df = make_df(
        spark, schema, [(1, 5), (2, 5), (3, None), (None, 5), (5, None)]
    )
    incoming_rows = [
        (1, 4),
        (1, None),
        (2, 5),
        (3, 0),
        (None, 4),
        (4, None),
        (4, 1),
        (5, None),
    ]
    newer_df = get_newer_records(
        make_df(spark, schema, incoming_rows), stored_df, ["key"], ["version"]
    )
    assert_rows_equal(newer_df, [(3, 0), (4, 1)])


def test_pair_in_order_resolves_conflicts_between_groups(spark, monkeypatch):
    monkeypatch.setattr(pairing, "ROWS_PER_BLOCK", 20)
    rng = Random(5)
    requests = [(rng.randrange(6), request_id) for request_id in range(50)]
    items = sorted({(rng.randrange(7), rng.randrange(70)) for _ in range(80)})
    pairs_df = pairing.pair_in_order(
        make_df(spark, "place int, taker int", requests),
        make_df(spark, "place int, item int", items),
        ["place"],
    )
    candidates = [
        (request_id, item)
        for request_key, request_id in requests
        for item_key, item in items
        if request_key == item_key
    ]
    assert_rows_equal(pairs_df, brute_force.greedy_pairs(candidates))


@pytest.mark.parametrize("own_items", [0, 1])
def test_pair_in_order_converges_quickly_for_interleaved_groups(
    spark, written_plans, own_items
):
    requests_df = spark.range(10_000).selectExpr("id % 2 AS place", "id AS taker")
    items_df = spark.range(-own_items, 20_000).selectExpr(
        "pmod(id + 1, 2) place", "floor(id / 2) item"
    )
    pairs_df = pairing.pair_in_order(requests_df, items_df, ["place"])
    assert_rows_equal(pairs_df, [(n, n - own_items) for n in range(10_000)])
    assert len(written_plans) <= 8


def test_time_tree_joins_interval_to_each_contained_point_exactly_once(spark):
    tree = TimeTree(7)
    intervals = [
        (start, end) for start in range(8) for end in range(start, tree.forever + 1)
    ]
    intervals_df = make_df(spark, "start long, end long", intervals).withColumn(
        "node", explode(tree.covering("start", "end"))
    )
    points_df = spark.range(8).withColumn("node", explode(tree.above("id")))
    expected = [
        (start, end, point) for start, end in intervals for point in range(start, end)
    ]
    assert_rows_equal(intervals_df.join(points_df, "node").drop("node"), expected)
