"""Datasets: table stores whose tables are registered in the Spark catalog for SQL access."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caremill.sources.store import TableStore, Transaction


class Dataset(TableStore):
    """A store with a catalog database, named after its last path segment and created if missing.

    Each commit points the database's external tables at the committed folders, so writes are also
    atomic for SQL readers. Write through the dataset, not with SQL statements.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        self.location = self.files.qualify(self.location)
        self.name = re.sub(r"[^a-z0-9]", "_", self.location.rsplit("/", 1)[-1].lower())
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION ?", [self.location]
        )
        db_location = spark.catalog.getDatabase(f"`{self.name}`").locationUri
        if self.files.qualify(unquote(db_location)) != self.location:
            raise ValueError(
                f"The database {self.name} already exists at {db_location}."
            )
        # The metastore may not be persistent, or a run may have stopped right after a commit.
        for table in self.tables:
            self._register(table)

    def full_name(self, table: str) -> str:
        return f"`{self.name}`.`{table.replace('`', '``')}`"

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[Transaction]:
        previous_tables = self.tables
        with super().transaction(batch_id) as txn:
            yield txn
        for table, state in self.tables.items():
            if state != previous_tables.get(table):
                self._register(table)

    def _register(self, table: str) -> None:
        name = self.full_name(table)
        state = self.tables[table]
        folders = [folder.partition("/")[2] for folder in state.folders] or ["empty"]
        glob_pattern = "{" + ",".join(folders) + "}" if len(folders) > 1 else folders[0]
        location = self.path(f"{table}/{glob_pattern}")
        if not state.folders:
            self.files.make_folder(location)
        schema = StructType.fromJson(state.schema).toNullable()
        exists = self.spark.catalog.tableExists(name)
        if exists and self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so its files are not ours."
            )
        if (
            exists
            and self.spark.table(name).schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION ?", [location])
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            create_ddl = f"CREATE TABLE {name} ({schema.toDDL()})"
            self.spark.sql(f"{create_ddl} USING parquet LOCATION ?", [location])


def literal_rows(spark: SparkSession, values: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame of rows to insert. Values are bound as parameters, never interpolated."""
    placeholders = ", ".join(f"({', '.join('?' * len(row))})" for row in values)
    return spark.sql(
        f"VALUES {placeholders}", [value for row in values for value in row]
    )
