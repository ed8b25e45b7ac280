"""Helpers for applying vectorized NumPy and Arrow code to a column in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caremill.functions.columns import column, columns_except

SLICE_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def sanitize_text(name: str) -> Column:
    """Return the named column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``input_col``.

    Only ``input_col``, a string or binary column, is serialized to Python. Several batches are held
    in memory at once, so the session's Arrow batch size is set to ``BATCH_BYTES`` unless it is
    already configured.
    """
    conf = df.sparkSession.conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, None) or BATCH_BYTES)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slices(batch):
                outputs = zip(compute(values), fields, strict=True)
                arrays = [pa.array(output, field.type) for output, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in a generator so Catalyst does not copy it into each filter and projection.
    computed_cols = inline(array(arrow_udf(process_batches, output_schema)(input_col)))
    return df.select(*columns_except(df, output_schema.names), computed_cols)


def filter_by_computed_columns(
    docs_df: DataFrame, add_columns: Callable[[DataFrame], DataFrame], verdict: Column
) -> DataFrame:
    """Filter on columns that ``add_columns`` derives from ``text``, returning the input columns."""
    other_cols = columns_except(docs_df, ["text"])
    if not other_cols:
        return add_columns(docs_df).where(verdict).select("text")
    filtered_df = add_columns(
        docs_df.select("text", struct(*other_cols).alias("others"))
    ).where(verdict)
    return filtered_df.select("text", "others.*").select(*map(column, docs_df.columns))


def broadcast_with_worker_cache[T, R](
    spark: SparkSession, data: T, build: Callable[[T], R]
) -> Callable[[], R]:
    """Broadcast ``data`` and return a getter that lazily computes ``build(data)`` inside tasks.

    ``data`` must be plain data of bounded size. Python workers retain broadcast values between
    tasks, so the built object is cached per worker.
    """
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> R:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each, not counting their first value."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    for start, end in runs(end_offsets, SLICE_BYTES):
        yield values[start:end]


def runs(end_offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges, splitting wherever ``end_offsets`` crosses a multiple of ``size``."""
    if len(end_offsets):
        yield from pairwise(
            [
                0,
                *(np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist(),
                len(end_offsets),
            ]
        )


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's contiguous data buffer and its n + 1 value offsets, rebased to 0."""
    binary_array = values.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray, text: bool = False) -> pa.Array:
    """Build an Arrow array without copying ``data``. This is the inverse of ``to_buffers``."""
    arrow_type = pa.large_string() if text else pa.large_binary()
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge and deduplicate two sorted index arrays in linear time."""
    indices = np.sort(np.concatenate([left, right]), kind="stable")
    return indices[np.diff(indices, prepend=-1) > 0]


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Return a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE = byte_lookup_table(b" \t\n\v\f\r")
CHARACTER_START = ~byte_lookup_table(range(0x80, 0xC0))
