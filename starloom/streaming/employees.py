"""Employee history from an incremental stream. Rows missing from a batch are not deletions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedupe import dedupe
from starloom.operators.joins import semi_join
from starloom.operators.ordering import with_next_timestamp
from starloom.plans.dimensions import EMPLOYEES
from starloom.plans.staging import stg_employees
from starloom.sources.changes import KeyedTable
from starloom.sources.warehouse import TableVersion, Warehouse
from starloom.streaming.job import StreamJob

LIVE_EMPLOYEES = "live_employees"

# `loaded_at` is stored as a tiebreaker: among rows with equal `updated_at`, the earliest load wins.
_VERSIONS_SCHEMA = {**EMPLOYEES.snapshot_schema, "loaded_at": "timestamp_ntz"}


def keep_employee_history(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Maintain an SCD Type 2 history with one version per `emp_id` and `updated_at`.

    Late-arriving versions are inserted in timestamp order. Each batch recomputes validity
    intervals only for the employees it contains.
    """

    def merge_batch(batch: DataFrame) -> Mapping[str, TableVersion]:
        existing = _employee_versions_table(warehouse).read().select(*batch.columns)
        combined = semi_join(existing, batch, EMPLOYEES.key).unionByName(batch)
        ranked = combined.withColumn(
            "earliness", F.col("updated_at") - F.col("loaded_at")
        )
        versions = dedupe(ranked, ["emp_id", "updated_at"], ["earliness"]).drop(
            "earliness"
        )
        with_valid_to = with_next_timestamp(
            versions, EMPLOYEES.key, "updated_at", "valid_to"
        )
        history = with_valid_to.withColumn("valid_from", F.col("updated_at"))
        return _employee_versions_table(warehouse).prepare_upsert(history).tables

    staged = stg_employees(raw).dropna(subset=["emp_id", "updated_at"])
    stream = staged.select(*EMPLOYEES.columns, "loaded_at")
    return StreamJob(warehouse, LIVE_EMPLOYEES, stream, merge_batch)


def read_employee_history(warehouse: Warehouse) -> DataFrame:
    """Return the history written so far by `keep_employee_history`."""
    return EMPLOYEES.history(
        _employee_versions_table(warehouse).read().drop("loaded_at")
    )


def _employee_versions_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, LIVE_EMPLOYEES, EMPLOYEES.key, _VERSIONS_SCHEMA)
