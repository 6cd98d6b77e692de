"""Point-in-time views of the raw feeds.

The raw tables are append-only, and every row has a load timestamp. Each run reads them as of
its run time, so any past run can be replayed with the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import timestamp_literal, timestamps_at_or_after
from starloom.operators.screens import KeyBloomFilter, should_prefilter, key_hash
from starloom.operators.staging import StagingSpec, is_rejected, stage
from starloom.operators.validity import IntervalColumns, as_of
from starloom.plans.staging import FEED_STAGING
from starloom.schema import create_local_df
from starloom.scratch import materialize

# An order row is valid from its load time until the order is deleted at the source.
SOURCE_VALIDITY_COLUMNS: IntervalColumns = ("loaded_at", "deleted_at")


class Feeds:
    """The raw order and employee tables, plus an optional table of orders deleted at the source.

    `staging` defines how the raw strings in the `orders` and `employees` feeds are parsed.
    """

    def __init__(
        self,
        orders: DataFrame,
        employees: DataFrame,
        deletions: DataFrame | None = None,
        staging: Mapping[str, StagingSpec] = FEED_STAGING,
    ):
        self.orders = orders
        self.employees = employees
        self.deletions = deletions
        self.staging = staging
        self._withdrawn: DataFrame | None = None
        self._screen: KeyBloomFilter | None = None
        self._lock = Lock()

    def staged_by(self, staging: Mapping[str, StagingSpec]) -> Feeds:
        """Return feeds over the same tables that use the given staging specs."""
        if staging == self.staging:
            return self
        return Feeds(self.orders, self.employees, self.deletions, staging)

    def around_year(self, year: int) -> Feeds:
        """Prefilter raw orders to `year` to reduce staging work. A few other orders may remain."""
        in_year = (
            self.staging["orders"]
            .types["order_date"]
            .may_be_in_year("order_date", year)
        )
        return Feeds(
            self.orders.filter(in_year), self.employees, self.deletions, self.staging
        )

    @cached_property
    def source_orders(self) -> DataFrame:
        """The raw orders with an `is_readable` flag and `deleted_at` (null unless deleted)."""
        is_readable = ~is_rejected(self.staging["orders"])
        return self._with_deleted_at(self.orders.withColumn("is_readable", is_readable))

    @cached_property
    def staged_orders(self) -> DataFrame:
        """The staged orders with `deleted_at`."""
        return self._with_deleted_at(stage(self.orders, self.staging["orders"]))

    @cached_property
    def staged_employees(self) -> DataFrame:
        return stage(self.employees, self.staging["employees"])

    def orders_at(self, run_at: datetime) -> DataFrame:
        """Return the staged orders that were loaded and not yet deleted as of `run_at`."""
        return as_of(self.staged_orders, run_at, SOURCE_VALIDITY_COLUMNS).drop(
            "deleted_at"
        )

    def staff_by_run(self, run_times: Sequence[datetime]) -> DataFrame:
        """Return the latest staged employee extract as of each run, tagged with `run_at`."""
        run_at_col = F.explode(timestamps_at_or_after("loaded_at", run_times)).alias(
            "run_at"
        )
        visible_loads = self.employees.select(run_at_col, "loaded_at")
        # Collects one row per run. Literal load timestamps let the scan skip all other extracts.
        latest_loads = visible_loads.groupBy("run_at").agg(F.max("loaded_at")).collect()
        is_latest_load = F.col("loaded_at").isin(
            [timestamp_literal(loaded_at) for _, loaded_at in latest_loads]
        )
        runs = create_local_df(
            visible_loads.sparkSession, latest_loads, dict(visible_loads.dtypes)
        )
        return self.staged_employees.filter(is_latest_load).join(runs, "loaded_at")

    def _with_deleted_at(self, orders: DataFrame) -> DataFrame:
        if self.deletions is None:
            return orders.withColumn("deleted_at", timestamp_literal(None))
        # Every model in every run joins the deletions, so aggregate and materialize them once.
        with self._lock:
            if self._withdrawn is None:
                earliest_deletions = (
                    self.deletions.dropna().groupBy("order_id").agg(F.min("deleted_at"))
                )
                self._withdrawn = materialize(
                    earliest_deletions.toDF("withdrawn_id", "deleted_at")
                )
                if should_prefilter(self._withdrawn):
                    hashes = self._withdrawn.select(key_hash(["withdrawn_id"]))
                    self._screen = KeyBloomFilter.of_hashes(hashes).stored()
        id_type = self._withdrawn.schema["withdrawn_id"].dataType
        if self._screen is None or orders.schema["order_id"].dataType != id_type:
            return self._looked_up(orders)
        not_deleted = self._screen.cleared(orders, ["order_id"])
        possibly_deleted = self._looked_up(self._screen.suspects(orders, ["order_id"]))
        return possibly_deleted.union(
            not_deleted.withColumn("deleted_at", timestamp_literal(None))
        )

    def _looked_up(self, orders: DataFrame) -> DataFrame:
        # Use null-safe equality. With plain equality, Spark would reuse this join's partitioning for
        # the downstream deduplication and could not split a skewed order ID in either step.
        join_condition = F.expr("order_id <=> withdrawn_id")
        return orders.join(self._withdrawn, join_condition, "left").drop("withdrawn_id")


def filter_loaded_as_of(raw_df: DataFrame, run_at: datetime) -> DataFrame:
    """Return the rows of a raw table loaded at or before `run_at`."""
    return raw_df.filter(F.col("loaded_at") <= timestamp_literal(run_at))


def exclude_latest_load(raw_df: DataFrame) -> DataFrame:
    """Return the rows of a raw table loaded before its latest load."""
    return raw_df.filter(F.col("loaded_at") < raw_df.agg(F.max("loaded_at")).scalar())
