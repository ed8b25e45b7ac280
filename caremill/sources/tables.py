"""Source table readers. Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from caremill.sources.files import FileSystem
from caremill.sources.schemas import TABLES

SPLIT_BYTES = 128 * 2**20

FILE_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
    "maxBytesPerTrigger": 256 * 2**30,
    # By default Spark silently skips files more than a week older than the latest one.
    "maxFileAge": "36500d",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, unique_key: str
) -> DataFrame:
    """Read a table and repartition it across all cores for compute-heavy processing.

    The shuffle is skipped if the table is large enough to provide one input split per core.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_large = FileSystem(spark, path).size(path) >= num_cores * SPLIT_BYTES
    return df if is_large else df.repartition(num_cores, unique_key)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a stream of its existing files and any files added later."""
    path = table_path(data_dir, name)
    if not FileSystem(spark, path).is_folder(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(TABLES[name])
        .options(**FILE_STREAM_OPTIONS)
        .parquet(path)
    )
