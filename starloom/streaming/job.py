"""Exactly-once streaming writes to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.folders import Folder
from starloom.sources.warehouse import TableVersion, Warehouse

# State grows with the data, so store it on disk in RocksDB unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose `step` prepares new versions of the tables each micro-batch changes.

    The checkpoint is stored in the warehouse under the job's name. A stateful stream has one state
    store per shuffle partition, fixed by `spark.sql.shuffle.partitions` on its first run.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    step: Callable[[DataFrame], Mapping[str, TableVersion]]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, with a trigger such as `processingTime="1 minute"`."""
        spark = self.stream.sparkSession
        checkpoint = Folder(spark, f"{self.warehouse.root}/_checkpoints/{self.name}")
        if self.warehouse.has_reached(self._step_name, 0) and not checkpoint.names():
            # Spark would restart batch IDs at 0, so new batches would be skipped as replays.
            raise FileNotFoundError(
                f"The stream has run before, but {checkpoint.path} is gone"
            )
        writer = self.stream.writeStream.foreachBatch(self.apply).trigger(**trigger)
        with _state_settings(spark):
            return writer.start(checkpointLocation=checkpoint.path)

    def drain(self) -> None:
        """Process everything that has arrived since the checkpoint, then stop."""
        self.start(availableNow=True).awaitTermination()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's tables together with its batch ID, so that replays are idempotent."""
        if self.warehouse.has_reached(self._step_name, batch_id):
            # Upstream stateful operators only commit their state if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            self.warehouse.commit(self.step(batch), {self._step_name: batch_id})

    @property
    def _step_name(self) -> str:
        return f"stream_{self.name}"


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query retains the settings it started with."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
