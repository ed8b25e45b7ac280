"""Nearest neighbours by inner product, as a join of blocks of queries with blocks of candidates.

Each pair of blocks is one bounded group of work. There, 8-bit matrix products with error bounds
rule out most pairs; the rest are recomputed in double precision and merged into a heap per query.
The bounds never rule out a true neighbour, so recall is 1.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from caremill.functions.columns import column
from caremill.llm.neighbour_tiles import CANDIDATE_TILE, search
from caremill.operators.ranking import first_per_key
from caremill.session import get_parallelism

BLOCK_COMPONENTS = 2**22
BLOCK_RESULTS = 2**19

_PAIR_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Each query's ``k`` nearest candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product of the original vectors in double precision, and ties go to the
    smaller id. A query meets all candidates of its dimension but the one with its own id. Rows take
    no part if their id is null, or their vector is null, empty or zero, or has a null or non-finite
    component. A repeated id counts once, with its smallest vector. Other columns are ignored, and
    an empty side gives no rows. A block holds about ``block_components`` numbers.
    """
    n_queries, query_components = _count_and_dimension(queries, vector_column)
    n_candidates, components = _count_and_dimension(candidates, vector_column)
    rows = math.ceil(
        max(1, query_components / block_components, n_queries * k / BLOCK_RESULTS)
    )
    cores = queries.sparkSession.sparkContext.defaultParallelism
    to_fill_cores = min(cores / rows, n_candidates / CANDIDATE_TILE)
    columns = math.ceil(max(1, components / block_components, to_fill_cores))

    def dealt(
        side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int
    ):
        return (
            _get_valid_vectors(side, id_column, vector_column)
            .withColumn(own, pmod(xxhash64("id"), lit(own_blocks)).cast("int"))
            .withColumn(other, explode(sequence(lit(0), lit(other_blocks - 1))))
            # The work is in the products, which adaptive execution cannot tell from the bytes.
            .repartition(_partition_count(side, rows * columns), "row", "column")
            .groupBy("row", "column")
        )

    best_of_blocks = (
        dealt(queries, "row", rows, "column", columns)
        .cogroup(dealt(candidates, "column", columns, "row", rows))
        .applyInArrow(
            lambda a, b: _search_blocks(a, b, k),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = best_of_blocks.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def _count_and_dimension(rows: DataFrame, vector_column: str) -> tuple[int, int]:
    count, components = rows.agg(
        F.count("*"), F.sum(array_size(column(vector_column)))
    ).first()
    return count, components or 0


def _partition_count(rows: DataFrame, block_pairs: int) -> int:
    """Several partitions for each pair of blocks, so that few pairs hash to the same one."""
    return min(4 * block_pairs, 4 * get_parallelism(rows.sparkSession))


def _get_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    # NaN is larger than any number here, so the two extremes expose every non-finite component.
    peak = greatest(F.abs(array_min("vector")), F.abs(array_max("vector")))
    is_whole = array_size(array_compact("vector")) == array_size("vector")
    valid = vectors.where(
        col("id").isNotNull() & is_whole & (peak > 0) & (peak < math.inf)
    )
    return first_per_key(valid, ["id"], ["vector"])


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    asked = _group_by_dimension(queries)
    offered = _group_by_dimension(candidates)
    found = (
        (query_id, -negated_id, score)
        for dimension in asked.keys() & offered.keys()
        for query_id, heap in search(*asked[dimension], *offered[dimension], k)
        for score, negated_id in heap
    )
    pairs = np.fromiter(found, _PAIR_DTYPE)
    return pa.table(
        {name: np.ascontiguousarray(pairs[name]) for name in _PAIR_DTYPE.names}
    )


def _group_by_dimension(block: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The ids and the matrix of the vectors of each dimension."""
    dimensions = pc.list_value_length(block["vector"])
    matrices = {}
    for dimension in dimensions.unique().to_pylist():
        rows = block.filter(pc.equal(dimensions, dimension))
        components = pc.list_flatten(rows["vector"]).to_numpy()
        matrices[dimension] = rows["id"].to_numpy(), components.reshape(-1, dimension)
    return matrices
