"""Parquet tables with atomic multi-table commits.

Plain Parquet has no updates, and overwriting a folder deletes it before the new rows are durable.
Here every write goes to a new folder, and a small versioned commit file then lists the folders that
make up each table. A failed write leaves the last commit intact. Nothing is ever deleted.

The listed folders hold exactly a table's rows, so any Parquet reader can read them in one scan.
"""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from caremill.functions.columns import column
from caremill.operators.joins import union_all
from caremill.scratch import materialize, new_folder_path
from caremill.session import run_in_parallel
from caremill.sources.files import FileSystem

# Appended folders are compacted to limit their number, unless they exceed this size.
LARGE_FOLDER_BYTES = 2**30
# Target bucket size for upsert tables, which are bucketed by key with one folder per bucket.
BUCKET_BYTES = 2**29

_BUCKET = "key_bucket"


@dataclass(frozen=True)
class TableState:
    """A table's schema, data folders and upsert ``keys``.

    With multiple ``buckets``, rows are hash-partitioned by ``bucket_by``, defaulting to all keys.
    """

    schema: dict
    folders: Sequence[str]
    keys: Sequence[str] = ()
    buckets: int = 1
    bucket_by: Sequence[str] = ()


class TableStore:
    """The tables under one location, as of the latest commit when the store was opened.

    A store supports one writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or new_folder_path(spark, "tables")).rstrip("/")
        self.files = FileSystem(spark, self.location)
        self.version = self._newest_version()
        self.last_batch_id = -1
        self.tables: dict[str, TableState] = {}
        if self.version:
            commit = json.loads(self.files.read_text(self._commit_path(self.version)))
            self.last_batch_id = commit["last_batch_id"]
            self.tables = {
                name: TableState(**state) for name, state in commit["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def path(self, folder: str) -> str:
        return f"{self.location}/{folder}"

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of a table."""
        return self.rows(self.tables[name])

    def get(self, name: str) -> DataFrame | None:
        """Read the committed rows of a table, or return None if it does not exist."""
        return self.read(name) if name in self else None

    def around(self, name: str, keys_df: DataFrame) -> DataFrame | None:
        """Like ``get``, but read only the buckets that can contain the keys in ``keys_df``."""
        return (
            self.rows(_prune_buckets(self.tables[name], keys_df))
            if name in self
            else None
        )

    def rows(self, table: TableState) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self.path, table.folders))

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of each named table."""
        return union_all(
            self.read(name).agg(
                lit(name).alias("table_name"), count("*").alias("row_count")
            )
            for name in names
        )

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator["Transaction"]:
        """Commit the block's writes atomically on exit, unless it raises.

        Streaming jobs pass their ``batch_id`` so that they can detect a replayed batch.
        """
        txn = Transaction(self)
        yield txn
        last_batch_id = self.last_batch_id if batch_id is None else batch_id
        tables = {name: asdict(state) for name, state in txn.tables.items()}
        commit = json.dumps({"last_batch_id": last_batch_id, "tables": tables})
        self.files.publish_text(self._commit_path(self.version + 1), commit)
        self.version += 1
        self.last_batch_id = last_batch_id
        self.tables = txn.tables

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the written rows."""
        with self.transaction() as txn:
            return txn.replace(name, df)

    def _commit_path(self, version: int) -> str:
        return self.path(f"_commits/{version:012d}.json")

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so a binary search avoids a listing."""
        step = 1
        while self.files.exists(self._commit_path(step)):
            step *= 2
        version = 0
        while step := step // 2:
            if self.files.exists(self._commit_path(version + step)):
                version += step
        return version


class Transaction:
    """Uncommitted writes, not yet visible to readers of the store."""

    def __init__(self, store: TableStore):
        self.store = store
        self.tables = dict(store.tables)

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self.store.rows(self.tables[name])

    def create(self, name: str, schema: str) -> None:
        """Create an empty table with the given schema if it does not exist."""
        self.tables.setdefault(
            name, TableState(StructType.fromDDL(schema).jsonValue(), [])
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        self.tables[name] = TableState(df.schema.jsonValue(), [self._write(name, df)])
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel and return the written rows by table name."""
        writes = list(tables.items())
        written_dfs = run_in_parallel(
            self.store.spark, lambda write: self.replace(*write), writes
        )
        return dict(zip(tables, written_dfs))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table by column name, creating the table if needed.

        A small new folder is compacted with older ones at most twice its size, so each row is
        rewritten O(log n) times and a stream does not leave one folder per batch.
        """
        table = self._table_for(name, df, keys=())
        old_folders = list(table.folders)
        new_folders = [self._write(name, df)]
        while old_folders and self._bytes(old_folders[-1:]) <= min(
            2 * self._bytes(new_folders), LARGE_FOLDER_BYTES
        ):
            if self._bytes(new_folders) > LARGE_FOLDER_BYTES:
                break
            new_folders.insert(0, old_folders.pop())
        if len(new_folders) > 1:
            compacted_df = self.store.rows(replace(table, folders=new_folders))
            new_folders = [self._write(name, compacted_df.hint("rebalance"))]
        self.tables[name] = replace(table, folders=old_folders + new_folders)

    def insert(
        self, name: str, df: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        """Append by position, like SQL INSERT, into the listed ``columns`` (default: all)."""
        schema = StructType.fromJson(self.tables[name].schema)
        input_df = df.toDF(*(columns or schema.names))
        if unknown_cols := sorted(set(input_df.columns) - set(schema.names)):
            raise ValueError(f"Table {name} has no columns {unknown_cols}.")
        padded_df = input_df.withColumns(
            {n: lit(None) for n in schema.names if n not in input_df.columns}
        )
        self.append(
            name, padded_df.select([column(f.name).cast(f.dataType) for f in schema])
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        deletes_df: DataFrame | None = None,
        bucket_by: Sequence[str] = (),
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deletes_df``. Each key may appear at most once.

        Only the buckets containing these keys are read and rewritten. Once those average more than
        twice the target size, the whole table is repartitioned into more buckets. If ``bucket_by``
        lists a subset of the keys, only those are hashed, and ``around`` needs no other columns.
        """
        if not set(bucket_by) <= set(keys):
            raise ValueError(
                f"Table {name} can be dealt only by its keys {list(keys)}."
            )
        table = self._table_for(name, df, keys)
        if not table.folders:
            self.tables[name] = replace(
                table, folders=[self._write(name, df)], buckets=1
            )
            return
        df = materialize(df)
        changed_keys = union_all(
            source.select(*keys) for source in (df, deletes_df) if source is not None
        )
        affected = _prune_buckets(table, changed_keys)
        if self._bytes(affected.folders) > 2 * BUCKET_BYTES * len(affected.folders):
            num_buckets = max(
                2 * table.buckets, math.ceil(self._bytes(table.folders) / BUCKET_BYTES)
            )
            affected = table = replace(table, buckets=num_buckets, bucket_by=bucket_by)

        existing_df = self.store.rows(affected)
        unchanged_df = existing_df.join(
            changed_keys,
            [existing_df[key].eqNullSafe(changed_keys[key]) for key in keys],
            "left_anti",
        )
        unaffected_folders = sorted(set(table.folders) - set(affected.folders))
        new_folders = self._write_buckets(name, unchanged_df.unionByName(df), table)
        self.tables[name] = replace(table, folders=unaffected_folders + new_folders)

    def _table_for(self, name: str, df: DataFrame, keys: Sequence[str]) -> TableState:
        table = self.tables.get(name) or TableState(df.schema.jsonValue(), [])
        table_dtypes = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(table.schema)
        }
        if table_dtypes != dict(df.dtypes):
            raise ValueError(
                f"Table {name} has the columns {table_dtypes}, not {dict(df.dtypes)}."
            )
        if table.keys and list(table.keys) != list(keys):
            raise ValueError(f"Table {name} takes only upserts by {list(table.keys)}.")
        return replace(table, keys=keys)

    def _write(self, name: str, df: DataFrame, *partition_cols: str) -> str:
        folder = f"{name}/{self.store.version + 1:012d}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_cols).parquet(self.store.path(folder))
        return folder

    def _write_buckets(self, name: str, df: DataFrame, table: TableState) -> list[str]:
        if table.buckets == 1:
            return [self._write(name, df)]
        bucketed_df = df.withColumn(_BUCKET, _bucket_id(table)).hint(
            "rebalance", _BUCKET
        )
        folder = self._write(name, bucketed_df, _BUCKET)
        entries = self.store.files.names(self.store.path(folder))
        return [
            f"{folder}/{entry}" for entry in entries if entry.startswith(f"{_BUCKET}=")
        ]

    def _bytes(self, folders: Sequence[str]) -> int:
        return sum(self.store.files.size(self.store.path(folder)) for folder in folders)


def _bucket_id(table: TableState) -> Column:
    """Compute the bucket ID. Keys are cast to their stored types, as the hash is type-sensitive."""
    schema = StructType.fromJson(table.schema)
    keys = (
        column(key).cast(schema[key].dataType) for key in table.bucket_by or table.keys
    )
    return pmod(xxhash64(*keys), lit(table.buckets))


def _prune_buckets(table: TableState, keys_df: DataFrame) -> TableState:
    """Restrict a table to the buckets that can contain the keys in ``keys_df``."""
    if table.buckets == 1:
        return table
    bucket_names = {
        f"{_BUCKET}={n}"
        for (n,) in keys_df.select(_bucket_id(table)).distinct().collect()
    }
    return replace(
        table,
        folders=[f for f in table.folders if f.rpartition("/")[2] in bucket_names],
    )
