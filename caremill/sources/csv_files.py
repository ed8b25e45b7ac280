"""Validate CSV against a declared schema, read it with inferred types, or read it as raw lines."""

from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    count,
    desc,
    get,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from caremill.functions.parsing import FIELD_PARSERS, narrowest_type
from caremill.scratch import materialize
from caremill.sources.lines import LineCheck, validate_lines, explode_numbered_lines

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^,"]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# monotonically_increasing_id stores the row index within each partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner_text = substring(field, lit(2), length(field) - 2)
        is_quoted = field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
        return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(
            field
        )

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def validate_csv(uploads: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Validate uploads with ``validate_lines`` against a mapping of column names to types.

    The header and empty lines are skipped, fields are matched by position, and empty fields become
    null. Each record also includes its ``line_number``.
    """
    return validate_lines(uploads, _build_line_validator(tuple(columns.items())))


@cache
def _build_line_validator(columns: tuple[tuple[str, str], ...]) -> LineCheck:
    """Build a validator, cached per schema because building is slower than parsing a small batch."""

    def split_line(line: Column) -> Column:
        text = line["text"]
        has_valid_quoting = ~text.contains('"') | text.rlike(_VALID_LINE_PATTERN)
        fields = when(has_valid_quoting, split_fields(text))
        return struct(line["number"].alias("number"), fields.alias("fields"))

    def parse_record(line: Column) -> Column:
        fields = line["fields"]
        values = [
            FIELD_PARSERS[dtype](get(fields, index)).alias(name)
            for index, (name, dtype) in enumerate(columns)
        ]
        record = struct(*values, line["number"].alias("line_number"))
        return struct(record.alias("record"), fields.alias("fields"))

    def validate_record(line: Column) -> Column:
        fields, record = line["fields"], line["record"]
        error = when(fields.isNull(), "misplaced quote")
        error = error.when(
            size(fields) != len(columns), f"expected {len(columns)} fields"
        )
        for index, (name, dtype) in enumerate(columns):
            if dtype != "string":
                parse_failed = isnull(record[name]) & (get(fields, index) != "")
                error = error.when(parse_failed, f"{name} is not a {dtype}")
        line_number = record["line_number"]
        return struct(
            line_number.alias("number"), record.alias("record"), error.alias("problem")
        )

    def parse_lines(lines: Column) -> Column:
        data_lines = F.filter(
            lines, lambda line: (line["number"] > 1) & (line["text"] != "")
        )
        return reduce(
            transform, (split_line, parse_record, validate_record), data_lines
        )

    return LineCheck.of(parse_lines)


def first_line(content_col: str) -> Column:
    return regexp_extract(content_col, r"\A(?:[^\r\n]++|\r(?!\n))*+", 0)


def detect_columns(uploads: DataFrame) -> DataFrame:
    """Return each upload's columns with their inferred type and count of non-empty values."""
    header_df = uploads.withColumn(
        "names", split_fields(nullif(first_line("content"), lit("")))
    )
    fields = when(col("line_number") > 1, split_fields(col("line")))
    cells_df = (
        explode_numbered_lines(header_df)
        .withColumn("fields", fields)
        .select(
            "file_id", "fields", posexplode_outer("names").alias("place", "column_name")
        )
        .dropna(subset="place")
    )
    values_df = cells_df.select(
        "file_id",
        (col("place") + 1).alias("position"),
        "column_name",
        nullif(get("fields", "place"), lit("")).alias("value"),
    )
    return values_df.groupBy("file_id", "position", "column_name").agg(
        narrowest_type(col("value")).alias("inferred_type"),
        count("value").alias("value_count"),
    )


def infer_header(headers: DataFrame, num_fields: int | None = None) -> list[str] | None:
    """Return the names in the widest valid ``header``, breaking ties by frequency, then sort order.

    A header is valid if its names are non-empty, distinct and match ``num_fields``, if given.
    """
    counts_df = headers.groupBy(split_fields(col("header")).alias("names")).count()
    width = size("names")
    num_distinct = size(array_distinct(array_remove(transform("names", lower), "")))
    valid_df = counts_df.where(
        (num_distinct == width) & (width == (num_fields or width))
    )
    top_row = valid_df.orderBy(width.desc(), desc("count"), "names").first()
    return top_row and top_row["names"]


def export_csv_folder(uploads: DataFrame, folder: str, header: Sequence[str]) -> None:
    """Write the data lines of uploads to a new folder of files that each begin with ``header``.

    Each task concatenates its uploads into a single file to avoid the small files problem.
    """
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK) == 0
    header_line = ",".join('"' + name.replace('"', '""') + '"' for name in header)
    prefix = when(is_first_row, f"{header_line}\n").otherwise("")
    text_df = uploads.select(
        concat(prefix, regexp_replace("content", r"\A[^\n]*+\n?", ""))
    )
    text_df.write.option("maxRecordsPerFile", 0).text(folder)


def read_csv_lines(
    spark: SparkSession, path: str, path_glob: str = "*.csv"
) -> DataFrame:
    """Read files matching ``path_glob`` as raw ``line`` rows, skipping first and blank lines."""
    return _read_data_lines(_read_file_headers(spark, path, path_glob), path, path_glob)


def read_exported_lines(
    spark: SparkSession, path: str, path_glob: str = "*"
) -> DataFrame:
    """Like ``read_csv_lines``, but in a single scan. The first line of a file must not be blank.

    The CSV reader skips each file's header and still splits large files across tasks. Using the
    newline as the field separator keeps each line in a single column.
    """
    reader = spark.read.schema("line string")
    lines = reader.csv(
        path, header=True, sep="\n", lineSep="\n", quote="", pathGlobFilter=path_glob
    )
    return lines.select(_strip_carriage_return("line").alias("line"))


def read_csv_inferred(
    spark: SparkSession, path: str, schema_if_empty: str
) -> DataFrame:
    """Read CSV files, taking column names from ``infer_header`` and inferring types from all rows.

    A column becomes a bigint, double or date if all its values parse as one, otherwise a string.
    """
    headers = materialize(_read_file_headers(spark, path, "*"))
    names = infer_header(headers)
    if not names:
        return spark.createDataFrame([], schema_if_empty)
    df = _read_data_lines(headers, path, "*").select(
        split_fields(col("line")).alias("fields")
    )
    fields = [nullif(get("fields", index), lit("")) for index in range(len(names))]
    dtypes = df.agg(*map(narrowest_type, fields)).first()
    return df.select(
        [FIELD_PARSERS[dtype](f) for f, dtype in zip(fields, dtypes)]
    ).toDF(*names)


def _read_data_lines(headers: DataFrame, path: str, path_glob: str) -> DataFrame:
    """Read data lines, restoring any that Spark skips as a header after a blank first line."""
    skipped_df = headers.where("header != first_filled").select("first_filled")
    return read_exported_lines(headers.sparkSession, path, path_glob).union(skipped_df)


def _read_file_headers(spark: SparkSession, path: str, path_glob: str) -> DataFrame:
    """Return each file's first line as ``header`` and first non-blank line as ``first_filled``."""
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter=path_glob).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        _strip_carriage_return("value").alias("line"),
    )
    indexed_df = lines.where("file_block_start = 0").withColumn(
        "place", monotonically_increasing_id()
    )
    non_blank_index = when(col("line").rlike(r"[^\x00-\x20]"), col("place"))
    return indexed_df.groupBy("file_path").agg(
        min_by("line", "place").alias("header"),
        min_by("line", non_blank_index).alias("first_filled"),
    )


def _strip_carriage_return(line_col: str) -> Column:
    stripped = left(line_col, length(line_col) - 1)
    return when(col(line_col).endswith("\r"), stripped).otherwise(col(line_col))
