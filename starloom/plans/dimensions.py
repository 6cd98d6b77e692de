"""The customer, product, employee and location dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.operators.contracts import enforce_contract
from starloom.operators.dedupe import dedupe, keep_latest_timestamp
from starloom.operators.history import history_view
from starloom.operators.scd2 import (
    CheckStrategy,
    TimestampStrategy,
    Scd2Config,
    rebuild_snapshot,
)
from starloom.operators.validity import VALIDITY_COLUMNS, latest_records_as_of
from starloom.plans import contracts
from starloom.plans.feeds import SOURCE_VALIDITY_COLUMNS, Feeds
from starloom.plans.staging import ADDRESS_COLUMNS, PRODUCT_COLUMNS, stg_location
from starloom.schema import Schema, text_sql

UPDATED_AT_COLUMN = "updated_at"


@dataclass(frozen=True)
class Dimension:
    """A type 2 slowly changing dimension (SCD2).

    The surrogate key hashes the `hashed` columns, so versions that match on them share a key.
    `source` builds the dimension's extract for each of the given run times.
    """

    name: str
    contract: Schema
    surrogate: str
    hashed: Sequence[str]
    tracking: Scd2Config
    source: Callable[[Dimension, Feeds, Sequence[datetime]], DataFrame]

    @property
    def key(self) -> Sequence[str]:
        return self.tracking.key

    @property
    def columns(self) -> list[str]:
        """The columns that come from the source."""
        derived = {self.surrogate, *VALIDITY_COLUMNS, "is_current"}
        return [name for name in self.contract if name not in derived]

    @property
    def attributes(self) -> list[str]:
        return [
            name for name in self.columns if name not in [*self.key, UPDATED_AT_COLUMN]
        ]

    @property
    def snapshot_schema(self) -> Schema:
        return {
            name: self.contract[name] for name in [*self.columns, *VALIDITY_COLUMNS]
        }

    @property
    def snapshot_table(self) -> str:
        return f"snapshot_{self.name}"

    @property
    def history_table(self) -> str:
        return f"dim_{self.name}_history"

    @property
    def current_table(self) -> str:
        return f"dim_{self.name}_current"

    def surrogate_key(self) -> Column:
        return surrogate_key(*self.hashed).alias(self.surrogate)

    def candidates(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the dimension's columns and `extra_columns`, dropping rows with a null key."""
        return df.select(*self.columns, *extra_columns).dropna(subset=list(self.key))

    def extract(self, df: DataFrame) -> DataFrame:
        """Return the latest record per key, breaking ties by the greatest attribute values."""
        return dedupe(
            keep_latest_timestamp(self.candidates(df), UPDATED_AT_COLUMN),
            self.key,
            [UPDATED_AT_COLUMN],
        )

    def keyed_extract(self, df: DataFrame) -> DataFrame:
        """Return the extract with its surrogate key, i.e. the current dimension on initial load."""
        return self.extract(df).select(self.surrogate_key(), "*")

    def extracts(self, feeds: Feeds, run_times: Sequence[datetime]) -> DataFrame:
        """Return the full extract as of each run, tagged with `run_at`."""
        return self.source(self, feeds, run_times)

    def history(self, snapshot: DataFrame) -> DataFrame:
        """Build the history table from a snapshot and enforce the schema contract."""
        keyed = history_view(snapshot).select(self.surrogate_key(), "*")
        return enforce_contract(keyed, self.contract)

    def rebuilt_history(self, feeds: Feeds, run_times: Sequence[datetime]) -> DataFrame:
        """Rebuild the history table for the given runs using only the feeds."""
        return self.history(
            rebuild_snapshot(self.extracts(feeds, run_times), self.tracking, run_times)
        )


@dataclass(frozen=True)
class OrderFeedSource:
    """A dimension source backed by the order feed. `staged_only` excludes rows staging rejects."""

    staged_only: bool

    def __call__(
        self, dimension: Dimension, feeds: Feeds, run_times: Sequence[datetime]
    ) -> DataFrame:
        orders = feeds.staged_orders if self.staged_only else feeds.source_orders
        candidates = dimension.candidates(orders, *SOURCE_VALIDITY_COLUMNS)
        return latest_records_as_of(
            candidates,
            dimension.key,
            UPDATED_AT_COLUMN,
            run_times,
            "run_at",
            SOURCE_VALIDITY_COLUMNS,
        )


def build_order_extracts(
    dimensions: Sequence[Dimension], feeds: Feeds, run_times: Sequence[datetime]
) -> DataFrame:
    """Build the `extracts` of several `OrderFeedSource` dimensions in one pass over the feed.

    Each row is tagged with its `dimension`. Columns that belong to other dimensions are null.
    """
    all_columns = dict.fromkeys(
        name for dim in dimensions for name in dim.columns if name != UPDATED_AT_COLUMN
    )

    def build_struct_sql(dimension: Dimension) -> str:
        conditions = [f"{name} IS NOT NULL" for name in dimension.key]
        conditions += ["is_readable"] * dimension.source.staged_only
        label = f"if({' AND '.join(conditions)}, {text_sql(dimension.name)}, NULL) AS dimension"
        dim_columns = dimension.columns
        values = [
            name if name in dim_columns else f"NULL AS {name}" for name in all_columns
        ]
        return f"struct({label}, {', '.join(values)})"

    inline_sql = f"inline(array({', '.join(map(build_struct_sql, dimensions))}))"
    candidates = feeds.source_orders.selectExpr(
        inline_sql, UPDATED_AT_COLUMN, *SOURCE_VALIDITY_COLUMNS
    )
    candidates = candidates.filter("dimension IS NOT NULL")
    key = ["dimension", *dict.fromkeys(name for dim in dimensions for name in dim.key)]
    return latest_records_as_of(
        candidates, key, UPDATED_AT_COLUMN, run_times, "run_at", SOURCE_VALIDITY_COLUMNS
    )


def _build_employee_extracts(
    dimension: Dimension, feeds: Feeds, run_times: Sequence[datetime]
) -> DataFrame:
    candidates = dimension.candidates(feeds.staff_by_run(run_times), "run_at")
    return dedupe(candidates, [*dimension.key, "run_at"], [UPDATED_AT_COLUMN])


CUSTOMERS = Dimension(
    name="customers",
    contract=contracts.DIM_CUSTOMERS_HISTORY,
    surrogate="cust_surr_id",
    hashed=["customer_id", "customer_name"],
    tracking=Scd2Config(["customer_id"], CheckStrategy(["customer_name"])),
    source=OrderFeedSource(staged_only=True),
)

# Product IDs and names are many-to-many, so a product needs both as a composite key.
PRODUCTS = Dimension(
    name="products",
    contract=contracts.DIM_PRODUCTS_HISTORY,
    surrogate="prod_surr_id",
    hashed=PRODUCT_COLUMNS,
    tracking=Scd2Config(
        ["product_id", "product_name"], CheckStrategy(["category", "sub_category"])
    ),
    source=OrderFeedSource(staged_only=False),
)

EMPLOYEES = Dimension(
    name="employees",
    contract=contracts.DIM_EMPLOYEES_HISTORY,
    surrogate="emp_surr_id",
    hashed=["emp_id", "first_name", "last_name"],
    tracking=Scd2Config(["emp_id"], TimestampStrategy(UPDATED_AT_COLUMN)),
    source=_build_employee_extracts,
)

# Comparing values also detects changes where the source did not update `updated_at`.
EMPLOYEES_BY_CHECK = replace(
    EMPLOYEES,
    name="employees_by_check",
    tracking=Scd2Config(EMPLOYEES.key, CheckStrategy(EMPLOYEES.attributes)),
)

TRACKED_DIMENSIONS = (CUSTOMERS, PRODUCTS, EMPLOYEES)


def active_employees(employees: DataFrame) -> DataFrame:
    """Filter to employees with status A. The current dimension itself includes all statuses."""
    return employees.filter(F.col("status") == "A")


def location_key() -> Column:
    return surrogate_key(*ADDRESS_COLUMNS).alias("location_surr_id")


def dim_location(raw_orders: DataFrame) -> DataFrame:
    """Build the location dimension from order feed addresses and enforce the schema contract."""
    keyed = stg_location(raw_orders).select(location_key(), "*")
    return enforce_contract(keyed, contracts.DIM_LOCATION)
