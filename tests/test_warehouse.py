from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from starloom.folders import Folder
from starloom.scratch import create_scratch_folder
from starloom.session import run_concurrently
from starloom.sources.changes import (
    MAX_FOLDERS,
    KeyedTable,
    compact_version,
    prepare_append,
)
from tests.support import at, column, make_df, rows


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(2))
    warehouse.replace("numbers", original_df.withColumn("id", F.col("id") + 10))
    assert column(warehouse.reopened().read("numbers"), "id") == [10, 11]
    assert column(original_df, "id") == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        warehouse.replace(
            "numbers", spark.range(9).filter("id < 8 OR raise_error('broken row')")
        )
    assert column(warehouse.reopened().read("numbers"), "id") == [0, 1]


def test_commit_publishes_tables_and_progress_atomically(spark, warehouse):
    version = warehouse.write("numbers", spark.range(2))
    with pytest.raises(KeyError):
        warehouse.reopened().read("numbers")
    warehouse.commit({"numbers": version}, {"counting": 4})
    reopened = warehouse.reopened()
    assert reopened.version("numbers") == version
    assert [reopened.has_reached("counting", n) for n in (3, 4, 5)] == [
        True,
        True,
        False,
    ]


def test_commit_from_stale_writer_is_rejected(warehouse):
    stale_writer = warehouse.reopened()
    warehouse.commit({}, {"writer": at(1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit({}, {"writer": at(2)})
    assert warehouse.reopened().progress("writer") == at(1)


def test_concurrent_commits_from_one_application_all_persist(spark, warehouse):
    run_concurrently(
        spark, *[lambda name=name: warehouse.commit({}, {name: 1}) for name in "abcdef"]
    )
    reopened = warehouse.reopened()
    assert all(reopened.has_reached(name, 1) for name in "abcdef")


def test_unused_folders_lists_only_unreferenced_folders(spark, warehouse):
    old_version = warehouse.write("numbers", spark.range(1))
    partitioned_version = warehouse.write(
        "numbers", spark.range(2), partition_by=F.col("id")
    )
    Folder(spark, f"{warehouse.root}/numbers").write_text(
        "notes.txt", "not the warehouse's own"
    )
    warehouse.commit({"numbers": old_version, "odd": partitioned_version.partition(1)})
    warehouse.replace("numbers", spark.range(3))
    assert warehouse.unused_folders() == list(old_version.folders)


def test_appends_limit_folder_count_without_rewriting_large_folder(spark, warehouse):
    large_version = warehouse.write("numbers", spark.range(100, 100_000))
    warehouse.commit({"numbers": large_version})
    for number in range(MAX_FOLDERS + 4):
        batch_df = spark.range(number, number + 1, numPartitions=1)
        warehouse.commit({"numbers": prepare_append(warehouse, "numbers", batch_df)})
        assert len(warehouse.version("numbers").folders) <= MAX_FOLDERS
    assert set(large_version.folders) < set(warehouse.version("numbers").folders)
    assert column(warehouse.read("numbers").filter("id < 100"), "id") == [
        *range(MAX_FOLDERS + 4)
    ]


def test_compaction_preserves_partitioning(spark, warehouse, monkeypatch):
    monkeypatch.setattr("starloom.sources.changes.MAX_FOLDERS", 1)
    first, second = (
        warehouse.write("numbers", spark.range(2), F.col("id")) for _ in range(2)
    )
    compacted_version = compact_version(warehouse, "numbers", first.plus(second))
    assert len(compacted_version.folders) == 2
    assert column(warehouse.scan(compacted_version.partition(1)), "id") == [1, 1]


def test_upsert_keeps_latest_batch_per_key_before_and_after_compaction(
    spark, warehouse
):
    table = KeyedTable(warehouse, "pairs", ["id"], {"id": "string", "n": "bigint"})
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), ("a", 3), (None, 2)],
        [("a", 4), ("c", 4)],
    ]
    for batch in batches:
        upsert = table.prepare_upsert(make_df(spark, "id string, n bigint", *batch))
        warehouse.commit(upsert.tables)
    assert rows(upsert.replaced) == [("a", 2), ("a", 3)]
    assert rows(table.read()) == [("a", 4), ("b", 1), ("c", 4), (None, 2)]
    table.fold()
    assert rows(warehouse.read("pairs")) == [("a", 4), ("b", 1), ("c", 4), (None, 2)]


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
