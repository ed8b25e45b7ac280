"""Compact binary storage for a corpus as a single stream of token ids, with random access.

A store is a directory. ``tokens/`` has one file per range of document ids, and each file is a
sequence of segments with this layout::

    document count (i64), document ids (i64), token end offset per document (i64),
    null id flag per document (u8), tokens as a directly addressable code (DAC)

``index/`` is a Parquet table with one row per segment. Each task attempt writes a uniquely named
file and only files listed in the index are read, so task retries never duplicate or lose tokens.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    spark_partition_id,
    xxhash64,
)

from caremill.functions.columns import column
from caremill.llm.batches import from_buffers, runs, slices, to_buffers, sanitize_text
from caremill.llm.direct_codes import CodeReader, encode
from caremill.llm.tokens import (
    END_ID,
    ID_BYTES,
    ID_TYPE,
    TextEncoder,
    broadcast_library_encoder,
)
from caremill.scratch import materialize
from caremill.session import get_parallelism
from caremill.sources.files import FileSystem

TOKENS_PER_BATCH = 2**16

_SEGMENT_SCHEMA = "part int, file string, offset long, n_documents long, n_tokens long"
_INDEX_SCHEMA = "file string, offset long, n_documents long, n_tokens long, start long"
_INDEX_STRIDE = 2**20
_I64 = np.dtype("<i8")


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize the documents and write them to a new store, in ascending document id order.

    Each text is tokenized in full and followed by ``end_id``, so a null or empty text is stored as
    just ``end_id``. Null ids sort first. Rows with duplicate ids are all written, ordered by a hash
    of their text. Other columns are ignored, and empty input gives an empty store. ``location``
    must be accessible to executors through ``pyarrow.fs``.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, location)
    if fs.exists(location):
        raise FileExistsError(location)
    tokens_dir = fs.qualify(f"{location}/tokens")
    fs.make_folder(tokens_dir)
    get_encoder = broadcast_library_encoder(spark, tokenizer_path)

    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    segments = materialize(
        # The input partition id is the last range key, so even identical rows span several ranges.
        texts.withColumns({"tie": xxhash64("text"), "split": spark_partition_id()})
        .repartitionByRange("doc_id", "tie", "split")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
        .mapInArrow(
            lambda batches: _write_file(
                tokens_dir, _encode_segments(batches, get_encoder, end_id)
            ),
            _SEGMENT_SCHEMA,
        )
    )
    _with_start_position(segments).write.parquet(f"{location}/index")


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read every document in a store as ``doc_id``, ``start`` token position and token ``ids``."""
    tokens_dir = FileSystem(spark, location).qualify(f"{location}/tokens")

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_file(tokens_dir, entry["file"]) as file:
                yield from _read_segment(file, entry["offset"], entry["start"])

    index = read_index(spark, location).repartition(get_parallelism(spark), "start")
    return index.mapInArrow(read_segments, "doc_id long, start long, ids binary")


def read_tokens(positions: DataFrame, location: str) -> DataFrame:
    """Look up the ``token_id`` at each ``position`` in a store, using a few small reads per lookup.

    Null and out-of-range positions are dropped, and repeated positions are deduplicated.
    """
    spark = positions.sparkSession
    tokens_dir = FileSystem(spark, location).qualify(f"{location}/tokens")
    segment_key = itemgetter("file", "offset", "n_documents", "start")

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (file_name, offset, n_documents, start), rows in groupby(
                batch.to_pylist(), segment_key
            ):
                segment_positions = [row["position"] for row in rows]
                with _open_file(tokens_dir, file_name) as file:
                    reader = CodeReader(
                        file.read_at, offset + _document_table_size(n_documents)
                    )
                    token_ids = [
                        int(reader.read(position - start)[0])
                        for position in segment_positions
                    ]
                yield pa.record_batch(
                    {"position": segment_positions, "token_id": token_ids}
                )

    strides_expr = f"sequence(start div {_INDEX_STRIDE}, (start + n_tokens - 1) div {_INDEX_STRIDE})"
    index = read_index(spark, location).withColumn(
        "stride", explode(expr(strides_expr))
    )
    return (
        positions.selectExpr("bigint(position) AS position")
        .distinct()
        .withColumn("stride", expr(f"position div {_INDEX_STRIDE}"))
        .join(index, "stride")
        .where("position >= start AND position < start + n_tokens")
        .sortWithinPartitions("position")
        .mapInArrow(look_up_tokens, "position long, token_id long")
    )


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read each segment's file, byte offset, document and token counts, and start position."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{location}/index")


def _with_start_position(segments: DataFrame) -> DataFrame:
    """Add each segment's global ``start`` position, using a two-level prefix sum of token counts.

    One sum runs within each file. The other runs over the file totals, with only one row per task.
    """
    n_tokens = col("n_tokens")
    file_start = F.sum(n_tokens).over(Window.orderBy("part")) - n_tokens
    start_in_file = (
        F.sum(n_tokens).over(Window.partitionBy("part").orderBy("offset")) - n_tokens
    )
    file_totals = segments.groupBy("part").agg(F.sum(n_tokens).alias("n_tokens"))
    file_starts = broadcast(file_totals.select("part", file_start.alias("shift")))
    index = segments.join(file_starts, "part").withColumn(
        "start", col("shift") + start_in_file
    )
    return index.drop("part", "shift")


def _encode_segments(
    batches: Iterable[pa.RecordBatch],
    get_encoder: Callable[[], TextEncoder],
    end_id: int,
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the serialized segment, document count and token count for each slice of texts."""
    for batch in batches:
        remaining_doc_ids = batch["doc_id"]
        for texts in slices(batch["text"]):
            doc_ids = remaining_doc_ids[: len(texts)]
            remaining_doc_ids = remaining_doc_ids[len(texts) :]
            data, offsets = to_buffers(get_encoder().encode(texts))
            ends = offsets[1:] // ID_BYTES
            tokens = np.insert(data.view(ID_TYPE), ends, end_id)
            header_fields = [
                [len(doc_ids)],
                doc_ids.fill_null(0).to_numpy(),
                ends + np.arange(1, len(doc_ids) + 1),
            ]
            header = np.concatenate(header_fields).astype(_I64).tobytes()
            yield header + np.asarray(doc_ids.is_null()).tobytes() + encode(
                tokens
            ), len(doc_ids), len(tokens)


def _write_file(
    directory: str, segments: Iterator[tuple[bytes, int, int]]
) -> Iterator[pa.RecordBatch]:
    first_segment = next(segments, None)
    if first_segment is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.dac"
    fs, path = _resolve_filesystem(directory)
    index_entries = []
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        for content, n_documents, n_tokens in chain([first_segment], segments):
            segment_location = {
                "part": np.int32(partition_id),
                "file": file_name,
                "offset": file.tell(),
            }
            index_entries.append(
                segment_location | {"n_documents": n_documents, "n_tokens": n_tokens}
            )
            file.write(content)
    yield pa.RecordBatch.from_pylist(index_entries)


def _read_segment(
    file: pa.NativeFile, offset: int, start: int
) -> Iterator[pa.RecordBatch]:
    n_documents = int.from_bytes(file.read_at(_I64.itemsize, offset), "little")
    header = file.read_at(_document_table_size(n_documents), offset)
    doc_ids, ends = np.frombuffer(header, _I64, 2 * n_documents, _I64.itemsize).reshape(
        2, n_documents
    )
    doc_ids = pa.array(doc_ids, mask=np.frombuffer(header[-n_documents:], bool))
    bounds = np.concatenate([[0], ends])
    reader = CodeReader(file.read_at, offset + len(header))
    for low, high in runs(ends, TOKENS_PER_BATCH):
        tokens = reader.read(int(bounds[low]), int(bounds[high] - bounds[low]))
        ids = from_buffers(tokens, (bounds[low : high + 1] - bounds[low]) * ID_BYTES)
        columns = [doc_ids[low:high], start + bounds[low:high], ids.cast(pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "start", "ids"])


def _document_table_size(n_documents: int) -> int:
    return _I64.itemsize * (1 + 2 * n_documents) + n_documents


def _open_file(directory: str, file_name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(directory)
    return fs.open_input_file(f"{path}/{file_name}")


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
