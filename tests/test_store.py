from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from caremill import scratch
from caremill.session import run_in_parallel
from caremill.sources import store as stores
from caremill.sources.catalog import Dataset, literal_rows
from caremill.sources.store import TableStore
from tests.support import (
    assert_rows_equal,
    with_failing_rows,
    make_df,
    physical_plan,
    to_tuples,
)


def test_failed_transaction_commits_nothing(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("a", spark.range(1))
    with pytest.raises(PySparkException), store.transaction() as txn:
        txn.replace("a", spark.range(2))
        txn.replace("b", with_failing_rows(spark.range(3)))
    for reader in (store, TableStore(spark, tmp_path)):
        assert_rows_equal(reader.read("a"), [(0,)])
        assert "b" not in reader


def test_replacing_table_from_itself_keeps_previous_snapshot_readable(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    snapshot_df = store.replace("a", spark.range(3))
    assert_rows_equal(store.replace("a", snapshot_df.where("id > 1")), [(2,)])
    assert snapshot_df.count() == 3


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    stale_writer = TableStore(spark, tmp_path)
    writer.replace("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace("a", spark.range(2))


def test_upserts_and_deletes_match_dict_model_without_merge_on_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "BUCKET_BYTES", 1000)
    rng, schema = Random(2), "key int, value int"
    expected = {key: rng.getrandbits(30) for key in range(400)}
    TableStore(spark, tmp_path).replace(
        "a", make_df(spark, schema, list(expected.items())).coalesce(1)
    )
    for step in range(50):
        deleted_key, *upserted_keys = rng.sample([None, *range(5)], 3)
        updates_df = make_df(
            spark, schema, [(key, step) for key in upserted_keys]
        ).coalesce(1)
        store = TableStore(spark, tmp_path)
        with store.transaction() as txn:
            txn.upsert(
                "a", updates_df, ["key"], make_df(spark, "key int", [(deleted_key,)])
            )
        expected.pop(deleted_key, None)
        expected.update(dict.fromkeys(upserted_keys, step))
        arrow_tables = (
            pq.read_table(store.path(f), partitioning=None)
            for f in store.tables["a"].folders
        )
        assert_rows_equal(
            [row for table in arrow_tables for row in to_tuples(table)],
            list(expected.items()),
        )
        assert len(store.tables["a"].folders) <= 4

    plan = physical_plan(store.read("a"))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    folders_before = store.tables["a"].folders
    assert_rows_equal(store.read("a"), list(expected.items()))
    single_row_df = make_df(spark, schema, [(7, 0)])
    assert store.around("a", single_row_df).count() < 200
    with store.transaction() as txn:
        txn.upsert("a", single_row_df, ["key"])
    assert (
        len(set(folders_before) - set(store.tables["a"].folders))
        == 1
        < len(folders_before)
    )


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("a", spark.range(1))
    with pytest.raises(ValueError), store.transaction() as txn:
        txn.append("a", spark.range(1).select(col("id").cast("string")))


def test_dataset_inserts_into_listed_columns_by_position(spark, tmp_path):
    dataset = Dataset(spark, tmp_path / "with space")
    with dataset.transaction() as txn:
        txn.create("users", "id bigint, name string, note string")
    assert spark.table(dataset.full_name("users")).isEmpty()
    with dataset.transaction() as txn:
        txn.insert(
            "users",
            literal_rows(spark, [("O'Neil); --", 1), (None, 2)]),
            ["name", "id"],
        )
        txn.insert(
            "users", make_df(spark, "a string, b bigint", [("x", 3)]), ["note", "id"]
        )
    assert_rows_equal(
        dataset.read("users"),
        [(1, "O'Neil); --", None), (2, None, None), (3, None, "x")],
    )


def test_append_is_atomic_for_sql_readers(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    dataset.replace("numbers", spark.range(100_000))
    with pytest.raises(PySparkException), dataset.transaction() as txn:
        txn.append("numbers", spark.range(5))
        txn.append("numbers", with_failing_rows(spark.range(5)))
    with dataset.transaction() as txn:
        txn.append("numbers", spark.range(1))
        assert spark.table(dataset.full_name("numbers")).count() == 100_000
    assert len(dataset.tables["numbers"].folders) == 2
    assert spark.table(dataset.full_name("numbers")).count() == 100_001


def test_dataset_retains_rows_after_failed_replace_and_dropped_catalog_entry(
    spark, tmp_path
):
    dataset = Dataset(spark, tmp_path)
    dataset.replace("numbers", spark.range(1).selectExpr("'other shape' AS text"))
    dataset.replace("numbers", spark.range(5))
    dataset.replace("numbers", spark.range(1))
    with pytest.raises(PySparkException):
        dataset.replace("numbers", with_failing_rows(spark.range(3)))
    assert_rows_equal(dataset.read("numbers"), [(0,)])

    spark.sql(f"DROP TABLE {dataset.full_name('numbers')}")
    reopened = Dataset(spark, tmp_path)
    assert_rows_equal(spark.table(reopened.full_name("numbers")), [(0,)])


def test_dataset_rejects_existing_database_at_different_location(spark, tmp_path):
    Dataset(spark, tmp_path / "one" / "clinic")
    with pytest.raises(ValueError):
        Dataset(spark, tmp_path / "two" / "clinic")


def test_scratch_scope_cleans_up_only_files_created_in_scope(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    existing_df = scratch.materialize(spark.range(2))
    paths_before = set(shared_dir.iterdir())
    with scratch.scratch_scope(spark):
        assert scratch.materialize_with_sum(spark.range(3), "id")[1] == 3
        assert set(shared_dir.iterdir()) > paths_before
    assert set(shared_dir.iterdir()) == paths_before
    assert existing_df.count() == 2


def test_scratch_scope_applies_to_its_parallel_jobs_but_not_other_threads(spark):
    with scratch.scratch_scope(spark), ThreadPoolExecutor() as pool:
        unscoped_df = pool.submit(scratch.materialize, spark.range(2)).result()
        (scoped_df,) = run_in_parallel(spark, scratch.materialize, [spark.range(2)])
    assert unscoped_df.count() == 2
    assert not Path(urlparse(scoped_df.inputFiles()[0]).path).exists()


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
