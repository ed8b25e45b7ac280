import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from caremill.llm import jobs, simhash
from tests import brute_force
from tests.llm.texts import documents, make_edge_case_documents, generate_text
from tests.support import (
    assert_rows_equal,
    make_df,
    physical_plan,
    read_source_table,
    to_tuples,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple], radius: int = 2) -> list[tuple]:
    """Return each row's ID, unsigned fingerprint and the minimum ID in its connected component."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    edges = [
        (a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= radius
    ]
    components = brute_force.groups(distinct, edges)
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    m
                    for m, f in fingerprints
                    if f in components[fingerprint] and m is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("radius, shard_fingerprints", [(0, 50), (2, 20), (3, 10_000)])
def test_finds_each_similar_pair_once_with_skewed_fingerprints(
    spark, radius, shard_fingerprints
):
    random = Random(radius)

    def flip_random_bits(value: int, bit_width: int) -> int:
        return value ^ sum(
            1 << bit for bit in random.sample(range(bit_width), random.randrange(4))
        )

    centres = [0, 2**64 - 1, *(random.getrandbits(64) for _ in range(60))]
    values = {flip_random_bits(centre, 64) for centre in centres for _ in range(8)}
    values = sorted(
        map(signed, values | {flip_random_bits(centres[2], 14) for _ in range(900)})
    )
    fingerprints_df = make_df(spark, "fingerprint long", [(value,) for value in values])
    expected = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert_rows_equal(
        simhash.find_similar_pairs(fingerprints_df, radius, shard_fingerprints),
        expected,
    )


def test_near_duplicates_are_grouped_transitively(spark):
    rows = [(100 - n, generate_text(1, 1500 + n)) for n in range(60)] + [
        (200, generate_text(2, 1500))
    ]
    expected = reference_groups(rows)
    assert any(
        (a[1] ^ b[1]).bit_count() > 2 and a[2] == b[2]
        for a, b in combinations(expected, 2)
    )
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    assert_rows_equal(
        simhash.near_duplicate_groups(docs), [(n, signed(f), c) for n, f, c in expected]
    )


def test_groups_edge_cases_and_deduplicates_to_one_row_per_group(spark, settings):
    docs, rows = make_edge_case_documents(spark)
    expected = reference_groups(rows)
    assert_rows_equal(
        simhash.near_duplicate_groups(docs), [(n, signed(f), c) for n, f, c in expected]
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = simhash.drop_near_duplicates(docs)
    # Expect one shuffle for the documents and one for the keys of the retained rows.
    assert (
        physical_plan(deduplicated_df).count("Exchange hashpartitioning(_identity") == 2
    )
    assert "hashpartitioning(cast(" not in physical_plan(deduplicated_df)
    assert deduplicated_df.columns == docs.columns
    component_ids = {component_id for *_, component_id in expected}
    assert_rows_equal(
        deduplicated_df,
        list({row for row in to_tuples(docs) if row[0] in component_ids}),
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_all_pairs_reference(spark, sample_dir):
    rows = to_tuples(
        read_source_table(sample_dir, "documents").select(["doc_id", "text"])
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_groups(rows)
    ]
    assert_rows_equal(jobs.document_duplicates(spark, sample_dir), expected)
