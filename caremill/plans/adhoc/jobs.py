"""Job for running an ad hoc SQL file."""

import json
from datetime import date
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from caremill.plans.adhoc.tables import resolve_table
from caremill.sources.catalog import Dataset
from caremill.sources.stored_sql import (
    append_sql_file,
    run_sql_file,
    get_referenced_tables,
)

UNANSWERED_GAPS_SQL = files(__package__) / "sql" / "unanswered_gaps.sql"


def sql_file_job(
    spark: SparkSession,
    data_dir: str,
    sql_file: str | None = None,
    parameters: str = '{"year": 2025}',
    target: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run a Spark SQL file, by default one that counts unanswered care gaps.

    The file references tables as {claims} and parameters as :year. Parameter values come from the
    JSON object ``parameters`` and are bound, not interpolated; write dates as {"date": "2025-01-31"}.
    If ``target`` is set, the result is appended to that table in the dataset at ``output``.
    """
    sql_path = Path(sql_file) if sql_file else UNANSWERED_GAPS_SQL
    tables = {
        name: resolve_table(spark, data_dir, name)
        for name in get_referenced_tables(sql_path)
    }
    bind_params = {
        name: date.fromisoformat(value["date"]) if isinstance(value, dict) else value
        for name, value in json.loads(parameters).items()
    }
    if not target:
        return run_sql_file(spark, sql_path, bind_params, **tables)
    dataset = Dataset(spark, output)
    append_sql_file(dataset, target, sql_path, bind_params, **tables)
    return dataset.read(target)
