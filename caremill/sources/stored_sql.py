"""Run Spark SQL statements stored in files."""

import logging
from collections.abc import Mapping
from importlib.resources.abc import Traversable
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from caremill.sources.store import TableStore

log = logging.getLogger(__name__)


def get_referenced_tables(sql_file: Traversable) -> set[str]:
    """Return the names of the table placeholders in ``sql_file``."""
    parts = Formatter().parse(sql_file.read_text(encoding="utf-8"))
    return {name for _, name, _, _ in parts if name}


def run_sql_file(
    spark: SparkSession,
    sql_file: Traversable,
    parameters: Mapping[str, object] | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run the statement in ``sql_file``, a path or a package resource.

    ``:name`` is a named parameter, bound as a typed value to prevent SQL injection.
    ``{name}`` refers to the DataFrame passed under that name; literal braces must be doubled.
    """
    return spark.sql(
        sql_file.read_text(encoding="utf-8"), dict(parameters or {}), **tables
    )


def append_sql_file(
    store: TableStore,
    target: str,
    sql_file: Traversable,
    parameters: Mapping[str, object] | None = None,
    **tables: DataFrame,
) -> None:
    """Append the result of ``run_sql_file`` to the ``target`` table, matching columns by name.

    The table is created if missing. Failures are logged and re-raised, and nothing is appended.
    """
    try:
        result_df = run_sql_file(store.spark, sql_file, parameters, **tables)
        with store.transaction() as txn:
            txn.create(target, result_df.schema.toNullable().toDDL())
            txn.insert(target, result_df, result_df.columns)
    except Exception:
        log.exception("%s failed and appended nothing to %s", sql_file.name, target)
        raise
