from zlib import crc32

import numpy as np
import pytest

from caremill.llm import batches, direct_codes, jobs, token_store
from caremill.llm.tokens import pack_ids
from tests.llm.texts import documents, reference_token_ids, make_edge_case_documents
from tests.support import assert_rows_equal, make_df, read_source_table, to_tuples


def make_code_reader(
    values: np.ndarray, read_sizes: list | None = None
) -> direct_codes.CodeReader:
    buffer = b"before" + direct_codes.encode(values)

    def read_at(size: int, offset: int) -> bytes:
        if read_sizes is not None:
            read_sizes.append(size)
        return buffer[offset : offset + size]

    return direct_codes.CodeReader(read_at, len(b"before"))


def skewed(count: int) -> np.ndarray:
    random = np.random.default_rng(count)
    return random.integers(2**32, size=count) >> random.choice(
        [0, 10, 20, 28, 30, 32], count
    )


@pytest.mark.parametrize(
    "values",
    [*map(skewed, (1, 511, 512, 513, 3000)), np.zeros(9, int), np.full(9, 2**32 - 1)],
)
def test_values_and_ranges_round_trip(values):
    reader = make_code_reader(values)
    assert [reader.read(n)[0] for n in range(len(values))] == values.tolist()
    for start in (0, len(values) // 3):
        assert (
            reader.read(start, len(values) - start).tolist() == values[start:].tolist()
        )


def test_point_lookup_reads_few_bytes_and_encoding_compresses_input():
    values, read_sizes = skewed(200_000), []
    position = int(np.flatnonzero(values > 2**31)[-1])
    assert make_code_reader(values, read_sizes).read(position)[0] == values[position]
    assert sum(read_sizes) < 400
    assert len(direct_codes.choose_widths(values)) > 2
    assert len(direct_codes.encode(values)) < 2 * len(values)


def expected_store_layout(rows: list[tuple]) -> list[tuple]:
    """Return the expected ID, start offset and token IDs of each document in the store."""
    layout, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        layout.append((doc_id, start, ids := [*reference_token_ids(text), 0]))
        start += len(ids)
    return layout


def test_edge_cases_round_trip_by_document_and_by_position(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 20)
    (docs, rows), location = make_edge_case_documents(spark), str(
        tmp_path / "with space"
    )
    token_store.write_token_store(docs, location)
    # Simulate a partial file left by a lost executor.
    (tmp_path / "with space" / "tokens" / "000000-unfinished.dac").write_bytes(
        b"cut off"
    )

    expected = expected_store_layout(rows)
    stored_df = token_store.read_documents(spark, location)
    assert_rows_equal(
        stored_df, [(doc_id, start, pack_ids(ids)) for doc_id, start, ids in expected]
    )
    stream = [token for *_, ids in expected for token in ids]
    valid_positions = [*range(40), *range(40, len(stream), 997), len(stream) - 1]
    positions_df = make_df(
        spark,
        "position int",
        [(n,) for n in [*valid_positions, 0, -1, None, len(stream)]],
    )
    assert_rows_equal(
        token_store.read_tokens(positions_df, location),
        [(n, stream[n]) for n in valid_positions],
    )


def test_empty_input_writes_empty_store_and_overwrite_raises(spark, tmp_path):
    location = str(tmp_path / "store")
    token_store.write_token_store(documents(spark, []), location)
    assert token_store.read_documents(spark, location).isEmpty()
    with pytest.raises(FileExistsError):
        token_store.write_token_store(documents(spark, ["text"]), location)


def test_job_matches_reference_tokenizer(spark, sample_dir):
    rows = to_tuples(
        read_source_table(sample_dir, "documents").select(["doc_id", "text"])
    )
    expected = [
        (doc_id, start, len(ids), crc32(pack_ids(ids)))
        for doc_id, start, ids in expected_store_layout(rows)
    ]
    assert_rows_equal(jobs.token_store_export(spark, sample_dir), expected)
