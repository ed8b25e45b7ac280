"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). The
graph shrinks by a constant factor per iteration in expectation, so long chains need O(log n)
iterations. Before each iteration, every task also runs a local union-find over its own edges. Once
the remaining edges fit in a single batch, one last union-find completes the labelling.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit, struct, xxhash64

from caremill.operators import stars
from caremill.operators.joins import lookup_join
from caremill.scratch import materialize
from caremill.session import ship_module_to_executors

ship_module_to_executors(stars)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another node by an edge ``a, b``.

    Each component is identified by one of its nodes.
    """
    mapping_dfs = []
    edges_df = materialize(_normalize_edges(edges_df))
    for seed in count():
        edge_count = edges_df.count()
        if edge_count <= stars.EDGES_AT_ONCE:
            break
        edges_df = materialize(_sparsify_edges(edges_df, seed))
        mapping_df = _contract_nodes(edges_df, seed)
        mapping_dfs.append(mapping_df)
        for endpoint in ("a", "b"):
            relabelled_df = lookup_join(
                edges_df,
                mapping_df.withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            edges_df = relabelled_df.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges_df = materialize(_normalize_edges(edges_df))

    labels_df = _contract_nodes(_sparsify_edges(edges_df.coalesce(1), seed), seed)
    for mapping_df in reversed(mapping_dfs):
        labels_df = lookup_join(
            mapping_df, labels_df.toDF("component", "final"), ["component"]
        ).select("node", coalesce("final", "component").alias("component"))
    return labels_df


def with_component(df: DataFrame, node_column: str, edges_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    labels_df = connected_components(edges_df).withColumnRenamed("node", node_column)
    return lookup_join(df, labels_df, [node_column]).withColumn(
        "component", coalesce("component", node_column)
    )


def _hash_node(node_column: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_column)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a != b")
        .selectExpr("least(a, b) a", "greatest(a, b) b")
        .distinct()
    )


def _sparsify_edges(edges_df: DataFrame, seed: int) -> DataFrame:
    """Reduce the number of edges within each partition while preserving connectivity."""
    hashed_df = edges_df.select("a", "b", _hash_node("a", seed), _hash_node("b", seed))
    return hashed_df.mapInPandas(stars.local_stars, edges_df.schema)


def _contract_nodes(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    # Column a holds the centre of each star graph, which always has the smaller hash.
    candidates_df = edges_df.select(explode(array("a", "b")).alias("node"), "a")
    min_candidate = F.min(struct(_hash_node("a", seed), "a"))
    return candidates_df.groupBy("node").agg(min_candidate["a"].alias("component"))
