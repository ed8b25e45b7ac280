"""Helpers for building test DataFrames, comparing results and inspecting query plans."""

from collections import Counter
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caremill.cli import JOBS
from caremill.sources.schemas import TABLES


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def _to_arrow(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    unknown_columns = {name for row in records for name in row} - set(
        arrow_schema.names
    )
    assert not unknown_columns, f"No such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted fields with null.

    ``schema`` is either a DDL string or the name of a source table.
    """
    return spark.createDataFrame(_to_arrow(schema, rows))


def add_rows(data_dir: Path, table: str, rows: list | pa.Table) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else _to_arrow(table, rows)
    file_name = f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def read_source_table(data_dir: str, table: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table}.parquet")


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference query from its sibling ``plain_sql`` module, or None."""
    module = import_module(JOBS[job_name].__module__.removesuffix("jobs") + "plain_sql")
    return getattr(module, job_name.upper(), None)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _normalize_value(value: object) -> object:
    return f"{value + 0.0:.11g}" if isinstance(value, float) else repr(value)


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, converting timestamps to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in column
        ]
        for column in map(pa.ChunkedArray.to_pylist, table.columns)
    ]
    return list(zip(*columns))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(
            tuple(map(_normalize_value, row))
            for row in (r if isinstance(r, list) else to_tuples(r))
        )
        for r in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    summary = f"{len(extra)} extra, such as {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    assert not (extra or missing), summary


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str | Path, sql: str
) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(actual, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""
    column_sets = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            column_sets.append(set(node.schema().fieldNames()))
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return column_sets


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final plan after adaptive query execution."""
    df.collect()
    return physical_plan(df)


def with_failing_rows(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when any row is evaluated."""
    return df.where("assert_true(rand() < 0, 'made-up failure') IS NULL")
