from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest

from caremill.llm import bins, jobs, packing
from caremill.llm.tokens import pack_ids
from tests.llm.texts import (
    documents,
    reference_token_ids,
    make_edge_case_documents,
    unpack_token_ids,
)
from tests.support import assert_rows_equal, make_df, read_source_table, to_tuples

PIECES_SCHEMA = "doc_id long, piece int, length long"


def optimal_bin_count(sizes: list[int], free_space: list[int], capacity: int) -> int:
    if not sizes:
        return len(free_space)
    size, *remaining_sizes = sizes
    next_states = [
        [*free_space[:i], free - size, *free_space[i + 1 :]]
        for i, free in enumerate([*free_space, capacity])
    ]
    return min(
        optimal_bin_count(remaining_sizes, state, capacity)
        for state in next_states
        if min(state) >= 0
    )


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def bound(sizes: list[int], capacity: int) -> int:
    return bins.bin_count_lower_bound(*np.unique(sizes, return_counts=True), capacity)


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_tuples(placements.select(["sequence_id", "offset", "length"]))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    """Return the expected pieces as ``(doc_id, piece, start, length, ids)`` tuples."""
    pieces = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, pack_ids(ids[start:end]))
            )
    return pieces


def test_optimal_bin_count_is_between_lower_bound_and_best_fit():
    rng = Random(1)
    for _ in range(300):
        capacity = rng.randrange(1, 30)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 7))]
        loads = np.bincount(bins.best_fit_decreasing(np.array(sizes), capacity), sizes)
        assert sorted(loads) == reference_best_fit(sizes, capacity)
        assert (
            bound(sizes, capacity)
            <= optimal_bin_count(sizes, [], capacity)
            <= len(loads)
        )


def test_lower_bound_is_tighter_than_volume_bound():
    assert bound([51] * 10, 100) == 10
    assert bound([34] * 30, 100) == 15
    assert bound([70] * 10 + [35] * 10, 100) == 15


def test_exchange_rounds_between_partitions_reduce_sequence_count(spark):
    rng = Random(2)
    rows = [(doc_id, 0, rng.randint(15, 60)) for doc_id in range(3000)]
    pieces_df = make_df(spark, PIECES_SCHEMA, rows)
    result = packing.pack(pieces_df, 100, partition_pieces=100, exchange_rounds=2)
    first_round = result.rounds[0]
    placements = result.placed.toArrow()
    assert 0 < first_round.certified < first_round.partitions and len(result.rounds) > 1
    assert (
        packing.sequence_count_lower_bound(pieces_df, 100)
        <= validate_and_count_sequences(placements, 100)
        < first_round.sequences
    )
    assert_rows_equal(placements.select(pieces_df.columns), rows)
    repartitioned_result = packing.pack(
        pieces_df.repartition(3), 100, partition_pieces=100, exchange_rounds=2
    )
    assert_rows_equal(repartitioned_result.placed, placements)


def test_duplicate_rows_are_spread_across_partitions_and_certified_in_one_round(spark):
    result = packing.pack(
        make_df(spark, PIECES_SCHEMA, [(None, 0, 34)] * 1000), 100, partition_pieces=100
    )
    (only_round,) = result.rounds
    assert only_round.partitions == only_round.certified == 10
    assert validate_and_count_sequences(result.placed, 100) == only_round.bound <= 505


@pytest.mark.parametrize("length", [None, 101])
def test_null_or_oversized_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 100)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    docs_df, rows = make_edge_case_documents(spark)
    placements_df = packing.pack(packing.split_into_pieces(docs_df, 64), 64).placed
    actual_df = placements_df.select("doc_id", "piece", "start", "length", "ids", "row")
    assert_rows_equal(
        actual_df, [(*piece, "extra") for piece in reference_pieces(rows, 64)]
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(placements_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(placements_df, 64)
    for sequence_id, offset, length, ids in to_tuples(
        placements_df.select("sequence_id", "offset", "length", "ids")
    ):
        assert unpack_token_ids(sequences[sequence_id].ids)[
            offset : offset + length
        ] == unpack_token_ids(ids)
        assert offset in sequences[sequence_id].offsets


def test_empty_input_produces_no_sequences(spark):
    pieces_df = packing.split_into_pieces(documents(spark, []))
    assert (
        packing.pack(pieces_df).placed.isEmpty()
        and packing.sequence_count_lower_bound(pieces_df) == 0
    )


def test_packing_job_packs_all_pieces_close_to_lower_bound(spark, sample_dir):
    rows = to_tuples(
        read_source_table(sample_dir, "documents").select(["doc_id", "text"])
    )
    expected_pieces = [
        (*piece, crc32(ids)) for *piece, ids in reference_pieces(rows, 2048)
    ]
    placements = jobs.sequence_packing(spark, sample_dir).toArrow()
    assert_rows_equal(placements.drop(["sequence_id", "offset"]), expected_pieces)
    assert validate_and_count_sequences(placements, 2048) <= 1.005 * bound(
        [piece[3] for piece in expected_pieces], 2048
    )
