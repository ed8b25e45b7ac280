"""Intermediate tables, written to shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremill.sources.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


@functools.cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="caremill-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        return _get_local_folder()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}_{uuid.uuid4().hex}"


def new_work_folder(spark: SparkSession) -> str:
    """Return a new path for intermediate data, which an enclosing ``scratch_scope`` cleans up."""
    folder = new_folder_path(spark, "work")
    _scope_folders.get([]).append(folder)
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using ``spark`` or else their own session.

    Besides truncating the lineage, this gives the optimiser accurate size statistics, so it picks
    join strategies from the actual size and estimation errors do not compound across iterations.
    """
    spark = spark or rows.sparkSession
    folder = new_work_folder(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_sum(rows: DataFrame, column: str) -> tuple[DataFrame, float]:
    """Materialize ``rows`` and also return the sum of ``column``, for callers to branch on."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(F.sum(column)).first()[0] or 0


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Consume results inside the block."""
    created_folders: list[str] = []
    token = _scope_folders.set(created_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in created_folders:
            FileSystem(spark, folder).remove(folder)
