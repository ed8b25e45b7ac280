"""Pack documents into training sequences, splitting only those longer than a sequence.

Pieces are hashed into partitions of bounded size, and each partition is bin-packed with best-fit
decreasing. A partition that meets its lower bound is certified optimal and is final. In partitions
with an optimality gap, the underfilled sequences are reshuffled and repacked. A new packing is
accepted only if it uses fewer sequences, so the sequence count never increases between rounds.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from caremill.functions.columns import column, columns_except, unique_column_name
from caremill.llm.bins import best_fit_decreasing, bin_count_lower_bound
from caremill.llm.tokens import END_ID, ID_BYTES, pack_ids, tokenize
from caremill.operators.joins import lookup_join, union_all
from caremill.scratch import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_PARTITION = 25_000
SHUFFLE_ROUNDS = 3

_PLACEMENT_SCHEMA = (
    "row long, length long, sequence_id long, offset long, filled long, "
    "sequences long, bound long, leads boolean"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RoundStats:
    """Statistics for the pieces processed in one packing round."""

    partitions: int
    certified: int
    sequences: int
    bound: int
    open_sequences: int
    open_pieces: int


@dataclass(frozen=True)
class Packing:
    """The pieces with their assigned ``sequence_id`` and ``offset``, and per-round statistics."""

    placed: DataFrame
    rounds: list[RoundStats]


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text and explode it into rows of ``piece``, ``start``, ``length`` and ``ids``.

    A document is the token ids of its full text followed by ``end_id``, so a null or empty text
    gives one token. Documents longer than ``capacity`` are split into full-length pieces, with the
    remainder as the first piece.
    """
    terminated_ids = concat("ids", lit(pack_ids([end_id])))
    tokenized = tokenize(docs, tokenizer_path, text_column).withColumn(
        "ids", terminated_ids
    )
    n_tokens = (F.length("ids") / ID_BYTES).cast("long")
    end_offsets = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))

    def split_ids(ids: Column) -> Column:
        return transform(
            end_offsets, lambda end, index: _piece_struct(ids, index, end, capacity)
        )

    # Binding the ids to a lambda argument copies them out of the row once instead of once per piece.
    pieces = transform(array("ids"), split_ids)[0]
    other_columns = columns_except(
        tokenized, [text_column, "piece", "start", "length", "ids"]
    )
    return tokenized.select(*other_columns, inline(pieces))


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    keys: Sequence[str] = ("doc_id", "piece"),
    partition_pieces: int = PIECES_PER_PARTITION,
    exchange_rounds: int = SHUFFLE_ROUNDS,
) -> Packing:
    """Assign every row, by its ``length``, to a sequence of at most ``capacity`` tokens.

    Pieces within a sequence are contiguous from offset 0; sequence ids are not consecutive.
    Partitioning and tie-breaking use a hash of ``keys``, so unique keys give the same packing on
    any cluster. Rows with duplicate or null keys are all assigned, and empty input gives empty
    output. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. The packing
    rounds use only the lengths; the other columns are shuffled once, in the final join.
    """
    row_id_column = unique_column_name(pieces, "row")
    other_columns = columns_except(pieces, ["sequence_id", "offset"])
    indexed = materialize(
        pieces.select(
            *other_columns, monotonically_increasing_id().alias(row_id_column)
        )
    )
    has_valid_length = col("length").between(1, capacity)
    n_pieces, n_valid = indexed.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}."
        )

    pending = _init_singleton_sequences(indexed, row_id_column, keys)
    is_open = (col("sequences") > col("bound")) & (col("filled") < capacity)
    finalized = []
    rounds = []
    partition_offset = 0
    n_input_sequences = math.inf
    while True:
        n_partitions = max(1, math.ceil(n_pieces / partition_pieces))
        packed = materialize(
            pending.withColumn(
                "part", partition_offset + pmod("draw", lit(n_partitions))
            )
            .groupBy("part")
            .applyInArrow(
                lambda partition: _repack_partition(partition, capacity),
                _PLACEMENT_SCHEMA,
            )
        )
        rounds.append(stats := _collect_round_stats(packed, is_open))
        logger.info("Packing round %d: %s", len(rounds), stats)
        n_uncertified = stats.partitions - stats.certified
        if (
            n_uncertified < 2
            or stats.sequences == n_input_sequences
            or len(rounds) > exchange_rounds
        ):
            break
        finalized.append(packed.where(~is_open))
        pending = packed.where(is_open).select(
            "row",
            "length",
            "sequence_id",
            "offset",
            xxhash64("sequence_id").alias("draw"),
        )
        partition_offset += n_partitions
        n_pieces = stats.open_pieces
        n_input_sequences = stats.open_sequences

    placements = union_all([*finalized, packed]).select(
        col("row").alias(row_id_column), "sequence_id", "offset"
    )
    return Packing(indexed.join(placements, row_id_column).drop(row_id_column), rounds)


def sequence_count_lower_bound(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> int:
    """Return a lower bound on the sequence count of any packing, from the length histogram."""
    histogram = (
        pieces.where(col("length").between(1, capacity)).groupBy("length").count()
    )
    sizes, counts = np.array(histogram.collect(), np.int64).reshape(-1, 2).T
    return bin_count_lower_bound(sizes, counts, capacity)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' start ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    return (
        placed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )


def _piece_struct(ids: Column, index: Column, end: Column, capacity: int) -> Column:
    start = greatest(end - capacity, lit(0))
    length = least(end, lit(capacity))
    piece_ids = substring(
        ids, (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    fields = {"piece": index, "start": start, "length": length, "ids": piece_ids}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _init_singleton_sequences(
    indexed: DataFrame, row_id_column: str, keys: Sequence[str]
) -> DataFrame:
    """Put each piece in its own sequence, with a ``draw`` hash that avoids skew on duplicate keys."""
    pieces = indexed.select(
        col(row_id_column).alias("row"),
        col("length").cast("long").alias("length"),
        xxhash64(*map(column, keys)).alias("key"),
    )
    duplicate_keys = pieces.groupBy("key").count().where("count > 1")
    partition_hash = when(col("count").isNull(), col("key")).otherwise(xxhash64("row"))
    return lookup_join(pieces, duplicate_keys, ["key"]).select(
        "row",
        "length",
        col("row").alias("sequence_id"),
        lit(0).alias("offset"),
        partition_hash.alias("draw"),
    )


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition, keeping the current packing unless the new one uses fewer sequences."""
    partition = partition.sort_by([("draw", "ascending"), ("offset", "ascending")])
    lengths = partition["length"].to_numpy()
    current_ids = (
        partition["sequence_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    sequence_ids = min(
        current_ids.astype(np.int64), best_fit_decreasing(lengths, capacity), key=np.max
    )

    order = np.lexsort((-lengths, sequence_ids))
    lengths = lengths[order]
    sequence_ids = sequence_ids[order]
    filled = np.bincount(sequence_ids, lengths).astype(np.int64)
    lower_bound = bin_count_lower_bound(
        *np.unique(lengths, return_counts=True), capacity
    )
    return pa.table(
        {
            "row": partition["row"].take(order),
            "length": lengths,
            "sequence_id": sequence_ids + (partition["part"][0].as_py() << 32),
            "offset": np.cumsum(lengths)
            - lengths
            - (np.cumsum(filled) - filled)[sequence_ids],
            "filled": filled[sequence_ids],
            "sequences": np.full(len(order), len(filled)),
            "bound": np.full(len(order), lower_bound),
            "leads": np.arange(len(order)) == 0,
        }
    )


def _collect_round_stats(packed: DataFrame, is_open: Column) -> RoundStats:
    is_partition_start = col("leads")
    is_sequence_start = col("offset") == 0
    totals = packed.agg(
        count_if(is_partition_start),
        count_if(is_partition_start & (col("sequences") == col("bound"))),
        count_if(is_sequence_start),
        coalesce(F.sum(when(is_partition_start, col("bound"))), lit(0)),
        count_if(is_open & is_sequence_start),
        count_if(is_open),
    )
    return RoundStats(*totals.first())
