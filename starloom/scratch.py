"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.folders import Folder
from starloom.session import run_concurrently


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that is removed when the application ends."""
    folder = Folder(spark, f"{_get_checkpoint_root(spark)}/starloom-{uuid4().hex}")
    folder.create_temporary()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back to truncate lineage and get size stats."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of a `with` block and delete its files on exit."""
    spark = df.sparkSession
    with Folder(
        spark, f"{_get_checkpoint_root(spark)}/starloom-{uuid4().hex}"
    ).temporary() as folder:
        path = f"{folder.path}/rows"
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `df` bucketed by `key`, so joins and aggregations on that key avoid a shuffle.

    Each task writes one file per bucket it has rows for; repartition first if that is too many.
    """
    spark = df.sparkSession
    table_name = f"starloom_{uuid4().hex}"
    writer = df.write.bucketBy(num_buckets, key).option(
        "path", f"{create_scratch_folder(spark)}/rows"
    )
    writer.saveAsTable(table_name, format="parquet")
    bucketed_df = spark.table(table_name)
    # Bucketing metadata requires a catalog entry, which can be dropped once the plan is resolved.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize one or more independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, *[partial(materialize, df) for df in tables.values()]
    )
    return dict(zip(tables, results))


def release_finished_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC to free the shuffle files of stored results before the next large shuffle.

    Spark deletes them once their plans are garbage collected, but only forces GC every 30 minutes.
    """
    spark._jvm.System.gc()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that the whole cluster shares"
    )
