"""The order fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import date_key, surrogate_key, year_from_key
from starloom.functions.times import format_timestamp
from starloom.operators.contracts import enforce_contract
from starloom.operators.dedupe import dedupe_sparse
from starloom.plans.contracts import FACT_ORDERS
from starloom.plans.dimensions import CUSTOMERS, PRODUCTS, location_key

ORDER_YEAR = "order_year"

# Rows that match on these columns are duplicates. An amended order counts as a separate version.
ORDER_DEDUPE_COLUMNS = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "sales",
    "quantity",
    "cost_percent",
]


def latest_copies(staged: DataFrame) -> DataFrame:
    """Deduplicate re-sent staged orders, keeping the latest record for each order version."""
    return dedupe_sparse(staged, ORDER_DEDUPE_COLUMNS, ["updated_at"])


def latest_forms(staged: DataFrame) -> DataFrame:
    """Return the latest staged record for each non-null order ID, across all its versions."""
    orders_with_id = staged.filter(F.col("order_id").isNotNull())
    return dedupe_sparse(
        orders_with_id, ["order_id"], ["updated_at", *ORDER_DEDUPE_COLUMNS[1:]]
    )


def fact_key() -> Column:
    """Return the fact's primary key. It includes `updated_at`, so a new timestamp changes it."""
    return surrogate_key(
        "order_id", "order_date", format_timestamp("updated_at")
    ).alias("fct_primary_key")


def order_year() -> Column:
    """Return the order year, which is the fact table's partition column."""
    return year_from_key("order_date_id").alias(ORDER_YEAR)


def fact_columns() -> list[Column | str]:
    """Return the column expressions that map staged orders to the fact schema."""
    return [
        fact_key(),
        CUSTOMERS.surrogate_key(),
        "order_id",
        "customer_id",
        date_key("order_date").alias("order_date_id"),
        date_key("ship_date").alias("ship_date_id"),
        "ship_mode",
        "emp_id",
        location_key(),
        PRODUCTS.surrogate_key(),
        "sales",
        "quantity",
        "cost_percent",
        "updated_at",
    ]


def fact_orders(staged: DataFrame) -> DataFrame:
    """Build the fact table with one row per order version and enforce the schema contract."""
    return enforce_contract(latest_copies(staged).select(*fact_columns()), FACT_ORDERS)


def build_fact_by_order(staged: DataFrame) -> DataFrame:
    """Build the fact table with one row per order ID and enforce the schema contract."""
    return enforce_contract(latest_forms(staged).select(*fact_columns()), FACT_ORDERS)
