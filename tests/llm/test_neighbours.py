from math import inf, nan

import numpy as np
import pytest

from caremill.llm import jobs, neighbour_tiles, plain_sql
from caremill.llm.neighbours import nearest_neighbours
from caremill.llm.tables import SCHEMAS
from tests.llm.texts import add_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, make_df


def brute_force(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        candidates = (row for row in rows if row[0] != query_id)
        scored = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1].item(), vec_id)
            for vec_id, vector in candidates
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize("dimension", [1, 64, 1500])
def test_inner_product_bounds_are_valid_and_tight(dimension):
    rng = np.random.default_rng(dimension)
    scales = 10.0 ** rng.integers(-30, 30, (200, 1))
    vectors = (rng.normal(size=(200, dimension)) * scales).astype(np.float32)
    tile = neighbour_tiles.quantise(np.arange(200), vectors)
    lower, upper = neighbour_tiles.inner_product_bounds(tile, tile)
    exact = vectors.astype(float) @ vectors.astype(float).T
    assert (
        tile.codes.dtype == np.int8
        and (lower <= exact).all()
        and (exact <= upper).all()
    )
    assert (upper - lower < 0.06 * np.outer(tile.length, tile.length)).all()


def test_tiled_search_matches_brute_force_with_many_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_tiles, "CANDIDATE_TILE", 16)
    monkeypatch.setattr(neighbour_tiles, "QUERY_TILE", 7)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(600, 8)) * rng.uniform(0.5, 2, (600, 1))).astype(
        np.float32
    )
    vectors[::3] = 2 * vectors[1]
    rows = list(enumerate(vectors.tolist(), -50))
    embeddings_df = make_df(spark, SCHEMAS["embeddings"], rows)
    result_df = nearest_neighbours(
        embeddings_df.where("vec_id % 2 = 0"), embeddings_df, 5, block_components=1500
    )
    assert_rows_equal(result_df, brute_force(rows[::2], rows, 5))


def test_ignores_invalid_vectors_and_handles_empty_input(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [-1.0, 0.0]), (2, [-1.0, 0.0])]
    invalid_rows = enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]], 3
    )
    edge_case_rows = [
        (None, [9.0, 9.0]),
        (9, [1.0, 1.0, 1.0]),
        valid_rows[0],
        (1, [5.0, 5.0]),
    ]
    embeddings_df = add_conflicting_columns(
        make_df(
            spark, SCHEMAS["embeddings"], [*valid_rows, *invalid_rows, *edge_case_rows]
        )
    )
    assert_rows_equal(
        nearest_neighbours(embeddings_df, embeddings_df),
        brute_force(valid_rows, valid_rows, 20),
    )
    assert nearest_neighbours(
        embeddings_df, make_df(spark, SCHEMAS["embeddings"], [])
    ).isEmpty()


def test_neighbours_job_has_full_recall(spark, sample_dir):
    result_df = jobs.embedding_neighbours(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, plain_sql.EMBEDDING_NEIGHBOURS)
