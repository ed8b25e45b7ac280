"""Split uploads into lines and validate them, accepting or rejecting each upload as a whole.

Each upload is split into one or more chunks (``pieces``) of bounded size, which are parsed
sequentially in a single scan with no shuffle. A typical upload is one chunk and needs one pass. An
oversized upload needs two: one to validate it and one to extract its records.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    inline_outer,
    least,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

PIECE_BYTES = 4 * 2**20


class LineCheck(NamedTuple):
    """Expressions that ``validate_lines`` uses to parse a chunk and to summarise each chunk."""

    parsed: Column
    tallies: Column

    @classmethod
    def of(cls, parse_lines: Callable[[Column], Column]) -> "LineCheck":
        """Build the expressions from a parser that filters out non-data lines and parses the rest.

        ``parse_lines`` maps an array of ``number, text`` to one of ``number, record, problem``.
        """

        def summarise_chunk(piece: Column) -> Column:
            return transform(array(parse_lines(_number_chunk_lines(piece))), _tally)[0]

        return cls(
            parse_lines(_number_chunk_lines(col("piece"))),
            transform("pieces", summarise_chunk),
        )


def explode_numbered_lines(uploads: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per ``line``, with a 1-based ``line_number``."""
    passthrough_cols = uploads.drop("content").columns
    # The arrays are never empty; the outer variants stop Spark from splitting twice to check that.
    chunks_df = _add_line_chunks(uploads).select(
        *passthrough_cols, explode_outer("pieces").alias("piece")
    )
    lines = inline_outer(_number_chunk_lines(col("piece")))
    return chunks_df.select(*passthrough_cols, lines.alias("line_number", "line"))


def validate_lines(uploads: DataFrame, validator: LineCheck) -> DataFrame:
    """Validate uploads line by line, rejecting any upload that contains an invalid line.

    Rows with ``records`` hold the contents of accepted uploads. One row per upload has the
    ``data_lines`` and ``bad_lines`` counts and, if it is rejected, the first error as ``reason``.
    """
    passthrough_cols = uploads.drop("content").columns

    def build_sum_expr(name: str) -> str:
        return f"if(place = 0, aggregate(tallies.{name}, 0L, (a, b) -> a + b), NULL) AS {name}"

    return (
        _add_line_chunks(uploads)
        .withColumn("tallies", when(size("pieces") > 1, validator.tallies))
        .select(
            *passthrough_cols,
            "tallies",
            posexplode_outer("pieces").alias("place", "piece"),
        )
        .withColumn("lines", validator.parsed)
        .withColumn("tallies", coalesce("tallies", array(_tally(col("lines")))))
        .selectExpr(
            *passthrough_cols,
            "if(array_max(tallies.bad_lines) = 0, lines.record, NULL) AS records",
            build_sum_expr("data_lines"),
            build_sum_expr("bad_lines"),
            "if(place = 0, get(array_compact(tallies.reason), 0), NULL) AS reason",
        )
    )


def _tally(lines: Column) -> Column:
    bad_lines = F.filter(lines, lambda line: line["problem"].isNotNull())
    first_error = get(bad_lines, 0)
    reason = concat(
        lit("line "), first_error["number"], lit(": "), first_error["problem"]
    )
    counts = size(lines).alias("data_lines"), size(bad_lines).alias("bad_lines")
    return struct(*counts, reason.alias("reason"))


def _add_line_chunks(uploads: DataFrame) -> DataFrame:
    """Add ``pieces``: chunks of lines (split on LF or CRLF), each with its starting line number."""

    def build_chunk(start: Column) -> Column:
        return struct(
            start.alias("first"), F.slice("texts", start, "step").alias("texts")
        )

    lines = split(replace("content", lit("\r\n"), lit("\n")), "\n")
    chunk_fraction = least(PIECE_BYTES / (octet_length("content") + 1.0), lit(1.0))
    return (
        uploads.withColumn("texts", lines)
        .withColumn("step", ceil(size("texts") * chunk_fraction).cast("int"))
        .withColumn(
            "pieces", transform(sequence(lit(1), size("texts"), "step"), build_chunk)
        )
    )


def _number_chunk_lines(piece: Column) -> Column:
    return transform(
        piece["texts"],
        lambda text, i: struct(
            (piece["first"] + i).alias("number"), text.alias("text")
        ),
    )
