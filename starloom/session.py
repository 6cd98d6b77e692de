"""Spark session configuration and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions at runtime, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so partition sizes in bytes understate the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # A build reuses far more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every Column makes building a wide plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_small_split_users: Counter[SparkSession] = Counter()
_small_split_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit input splits to 16 MB, unless the session sets its own split size.

    Parquet data expands about tenfold when decoded, which matters for tasks that sort their input.
    """
    with _small_split_lock:
        should_override = (
            spark in _small_split_users or spark.conf.get(_SPLIT_BYTES, None) is None
        )
        if should_override:
            _small_split_users[spark] += 1
            spark.conf.set(_SPLIT_BYTES, "16m")
    try:
        yield
    finally:
        with _small_split_lock:
            if should_override:
                _small_split_users[spark] -= 1
                if not _small_split_users[spark]:
                    del _small_split_users[spark]
                    spark.conf.unset(_SPLIT_BYTES)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so straggler tasks do not leave the cluster idle.

    Results are returned in input order. If a step fails, the others finish before it is re-raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
