"""Near-duplicate detection using SimHash fingerprints and an exact, tiled Hamming distance search.

Distinct fingerprints are grouped into tiles by population count (popcount). Two tiles are compared,
using XOR and popcount, only if their popcounts differ by at most the radius.

Comparing all such tiles would still be quadratic in the corpus size, so tiles are built within
shards of a fixed size. When fingerprints are split into ``radius + 2`` blocks of bits, any two
within the radius match on at least two blocks. Sharding once per pair of blocks therefore
co-locates every similar pair in at least one shard, so there are no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from caremill.functions.columns import column, unique_column_name
from caremill.llm.batches import sanitize_text, with_computed_columns
from caremill.operators.components import connected_components
from caremill.operators.joins import lookup_join
from caremill.operators.ranking import first_per_key
from caremill.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
SEED = 42
FINGERPRINTS_PER_SHARD = 8192

_HASH_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**17


def with_fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of the full text, as a signed long.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. A text shorter than a
    shingle is treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        values = texts.cast(pa.large_binary()).to_pylist()
        return [
            np.frombuffer(
                b"".join(_simhash(text, shingle_words) for text in values), "<i8"
            )
        ]

    return with_computed_columns(
        docs, sanitize_text(text_column), "fingerprint long", compute_fingerprints
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group (``component_id``).

    Groups are the connected components of fingerprints within Hamming distance ``radius``, and
    ``component_id`` is the smallest id in the group, or null if all its ids are null. Texts without
    words share fingerprint 0, which is matched like any other. There is one output row per input
    row, even for duplicate or null ids. Other columns are ignored, and empty input gives an empty
    result.
    """
    texts = docs.select(
        column(id_column).alias("doc_id"), column(text_column).alias("text")
    )
    members = materialize(with_fingerprint(texts, shingle_words).drop("text"))
    representatives = _find_representatives(
        members, "doc_id", radius
    ).withColumnRenamed("leader", "component_id")
    return lookup_join(members, representatives, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group in ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text.
    """
    key_column = unique_column_name(docs, "identity")
    doc_id = column(id_column)
    key_fields = doc_id.isNull(), doc_id, xxhash64(sanitize_text(text_column))
    row_key = struct(*(field.alias(f"key{n}") for n, field in enumerate(key_fields)))
    keyed_docs = docs.withColumn(key_column, row_key)
    texts = keyed_docs.select(
        col(key_column).alias("member"), column(text_column).alias("text")
    )
    representatives = _find_representatives(
        with_fingerprint(texts, shingle_words), "member", radius
    )
    retained_keys = representatives.where("first = leader").select(
        col("leader").alias(key_column)
    )
    # Match the join key type exactly so that the join reuses the deduplication shuffle.
    keyed_docs = keyed_docs.withColumn(
        key_column, col(key_column).cast(retained_keys.schema[key_column].dataType)
    )
    deduplicated = first_per_key(keyed_docs, [key_column], [key_column])
    return deduplicated.join(retained_keys, key_column, "left_semi").drop(key_column)


def find_similar_pairs(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    fingerprints_per_shard: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return every pair of fingerprints ``a < b`` within Hamming distance ``radius``.

    The input must have distinct ``fingerprint`` values. It is scanned three times, so it should be
    materialized.
    """
    masks = _block_pair_masks(radius)
    tiles = _build_tiles(fingerprints, masks, fingerprints_per_shard)
    join_keys = ["layout", "shard", "population", "left_slice", "right_slice"]
    all_slices = explode(sequence(lit(0).cast("long"), col("slices") - 1))
    candidate_popcounts = explode(sequence("population", col("population") + radius))
    left = (
        tiles.withColumnsRenamed({"slice": "left_slice", "tile": "left"})
        .withColumn("right_slice", all_slices)
        .withColumn("population", candidate_popcounts)
    )
    right = tiles.withColumnsRenamed({"slice": "right_slice", "tile": "right"})
    tile_pairs = left.join(right.withColumn("left_slice", all_slices), join_keys)

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for layout, *sides in zip(*batch.columns, strict=True):
                tile_pair = (side.values.to_numpy().view(np.uint64) for side in sides)
                yield from _compare_tiles(*tile_pair, radius, masks, layout.as_py())

    return tile_pairs.select("layout", "left", "right").mapInArrow(
        compare_tile_pairs, "a long, b long"
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(SEED),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _find_representatives(members: DataFrame, id_column: str, radius: int) -> DataFrame:
    """Return the minimum id of each fingerprint (``first``) and of its component (``leader``)."""
    min_ids = materialize(
        members.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    )
    components = connected_components(find_similar_pairs(min_ids, radius))
    clustered = materialize(
        min_ids.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    component_min_ids = clustered.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    representatives = lookup_join(clustered, component_min_ids, ["component"]).select(
        "fingerprint", "leader"
    )
    return min_ids.join(representatives, "fingerprint", "left").select(
        "fingerprint", "first", coalesce("leader", "first").alias("leader")
    )


def _block_pair_masks(radius: int) -> np.ndarray:
    if not 0 <= radius <= 62:
        raise ValueError("The radius must be from 0 to 62 bits.")
    boundaries = [64 * n // (radius + 2) for n in range(radius + 3)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return np.array([a | b for a, b in combinations(block_masks, 2)], np.uint64)


def _build_tiles(
    fingerprints: DataFrame, masks: np.ndarray, fingerprints_per_shard: int
) -> DataFrame:
    """Group fingerprints into tiles by layout, shard, ``slice`` and popcount (``population``).

    Shards skewed by many near-duplicates are split into slices to keep the tile size bounded.
    """
    n_shards = max(1, math.ceil(fingerprints.count() / fingerprints_per_shard))
    layouts = array(*(lit(mask).cast("long") for mask in masks.view(np.int64).tolist()))
    shard = pmod(xxhash64(col("fingerprint").bitwiseAND(col("mask"))), lit(n_shards))
    sharded = fingerprints.select(
        "fingerprint", posexplode(layouts).alias("layout", "mask")
    )
    sharded = sharded.select("fingerprint", "layout", shard.alias("shard"))
    n_slices = ceil(count("*") / (2 * fingerprints_per_shard)).alias("slices")
    skewed_shards = sharded.groupBy("layout", "shard").agg(n_slices).where("slices > 1")
    return (
        lookup_join(sharded, skewed_shards, ["layout", "shard"])
        .fillna({"slices": 1})
        .groupBy(
            "layout",
            "shard",
            "slices",
            pmod(xxhash64("layout", "fingerprint"), col("slices")).alias("slice"),
            bit_count("fingerprint").alias("population"),
        )
        .agg(collect_list("fingerprint").alias("tile"))
    )


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int, masks: np.ndarray, layout: int
) -> Iterator[pa.RecordBatch]:
    """Yield the similar pairs between two tiles, skipping those that another tile pair emits."""
    has_same_popcount = np.bitwise_count(left[0]) == np.bitwise_count(right[0])
    chunk_size = max(1, _PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), chunk_size):
        matches = np.flatnonzero(
            np.bitwise_count(left[start : start + chunk_size, None] ^ right) <= radius
        )
        a = left[start + matches // len(right)]
        b = right[matches % len(right)]
        first_shared_layout = ((a ^ b)[:, None] & masks == 0).argmax(axis=1)
        should_emit = (first_shared_layout == layout) & ((a < b) | ~has_same_popcount)
        if should_emit.any():
            a = a[should_emit].view(np.int64)
            b = b[should_emit].view(np.int64)
            yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})
