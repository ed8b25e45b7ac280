"""Read uploaded files as rows of ``file_id, file_name, arrived_at, content``.

Uploads come from the ``inbox_files`` table or, if a job is given an ``inbox`` directory, from the
files under it. The file name prefix, such as ``employees/``, identifies the kind of upload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    substr,
    xxhash64,
)

from caremill.sources.files import FileSystem
from caremill.sources.tables import (
    FILE_STREAM_OPTIONS,
    read_repartitioned,
    stream_table,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def is_kind(kind: str) -> Column:
    return col("file_name").startswith(f"{kind}/")


def is_csv() -> Column:
    return col("file_name").endswith(".csv")


def _files_to_uploads(files_df: DataFrame, inbox_path: str) -> DataFrame:
    """Convert files to uploads, hashing name and modification time into a deterministic ID."""
    file_name = substr("path", lit(len(inbox_path) + 2))
    return files_df.select(
        xxhash64(file_name, "modificationTime").alias("file_id"),
        file_name.alias("file_name"),
        col("modificationTime").alias("arrived_at"),
        col("content").cast("string"),
    )


def read_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Recursively read the files in ``inbox`` as uploads, named by their relative path."""
    inbox_path = FileSystem(spark, inbox).qualify(inbox)
    return _files_to_uploads(
        spark.read.load(inbox_path, "binaryFile", recursiveFileLookup=True), inbox_path
    )


def read_uploads(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Read all existing uploads as a batch DataFrame."""
    if inbox:
        return read_inbox(spark, inbox)
    return read_repartitioned(spark, data_dir, "inbox_files", "file_id")


def stream_uploads(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Read existing and newly arriving uploads as a stream."""
    if not inbox:
        return stream_table(spark, data_dir, "inbox_files")
    inbox_path = FileSystem(spark, inbox).qualify(inbox)
    files_df = spark.readStream.load(
        inbox_path,
        "binaryFile",
        _FILE_SCHEMA,
        recursiveFileLookup=True,
        **FILE_STREAM_OPTIONS,
    )
    return _files_to_uploads(files_df, inbox_path)


def explode_accepted_records(
    validated_df: DataFrame, file_id_alias: str = "file_id"
) -> DataFrame:
    """Explode the ``records`` of validated uploads, adding the upload ID as ``file_id_alias``.

    The coalesce stops Spark from inferring an empty-array filter, which would parse files twice.
    """
    return validated_df.select(
        inline(coalesce("records", array())), col("file_id").alias(file_id_alias)
    )


def filter_rejected_uploads(validated_df: DataFrame) -> DataFrame:
    """Return the uploads that failed validation, with the rejection ``reason``."""
    reason = explode(array_compact(array("reason"))).alias("reason")
    return validated_df.select("file_id", "file_name", reason)


def filter_unloaded_uploads(uploads_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the uploads that have no rows in ``target_df``."""
    return uploads_df.join(
        target_df.select("file_id").distinct(), "file_id", "left_anti"
    )
