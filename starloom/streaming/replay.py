"""Replay of historical rows to backfill a streaming job before it goes live."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.folders import Folder
from starloom.functions.times import timestamp_literal
from starloom.scratch import create_scratch_folder
from starloom.session import small_splits
from starloom.sources.warehouse import PARQUET_OPTIONS
from starloom.streaming.job import StreamJob


def replay(
    df: DataFrame,
    make_job: Callable[[DataFrame], StreamJob],
    num_batches: int = 3,
    in_order_of: str | None = None,
) -> None:
    """Stream all rows of `df` through a job in batches of roughly equal size.

    Batches are ordered by the timestamp column `in_order_of` if given, and arbitrarily otherwise.
    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    scratch = Folder(spark, create_scratch_folder(spark))
    staging_dir, source_dir = (
        Folder(spark, f"{scratch.path}/{name}") for name in ("waiting", "inbox")
    )
    batch_number = _batch_number(df, num_batches, in_order_of)
    writer = df.withColumn("batch", batch_number).write.options(**PARQUET_OPTIONS)
    with small_splits(spark):
        writer.partitionBy("batch").parquet(staging_dir.path)
    source_dir.create()
    stream = spark.readStream.schema(df.schema).parquet(
        source_dir.path, recursiveFileLookup=True
    )
    job = make_job(stream)
    for name in sorted(staging_dir.names(), key=len):
        if name.startswith("batch="):
            scratch.rename(f"waiting/{name}", f"inbox/{name}")
            job.drain()


def _batch_number(df: DataFrame, num_batches: int, time_column: str | None) -> Column:
    if time_column is None:
        return F.pmod(F.xxhash64(*df.columns), num_batches)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = df.agg(F.percentile_approx(time_column, quantiles)).first()[0] or []
    return sum(
        (
            (F.col(time_column) > timestamp_literal(bound)).cast("int")
            for bound in bounds
        ),
        F.lit(0),
    )
