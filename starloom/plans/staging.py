"""Staging layer: cast raw feed columns and rename them to their business names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.casts import ISO_DATE, INTEGER, decimal
from starloom.operators.dedupe import extract_dimension, filter_to_max
from starloom.operators.staging import StagingSpec, stage

ORDERS = StagingSpec(
    types={
        "row_id": INTEGER,
        "order_date": ISO_DATE,
        "ship_date": ISO_DATE,
        "postal_code": INTEGER,
        "sales": decimal(20, 2),
        "quantity": INTEGER,
        "cost_percent": decimal(3, 2),
    },
    renames={"sales_agent_id": "emp_id"},
)
EMPLOYEES = StagingSpec(
    types={"emp_id": INTEGER, "age": INTEGER, "hire_date": ISO_DATE},
    renames={"name": "first_name", "surname": "last_name"},
)
FEED_STAGING = {"orders": ORDERS, "employees": EMPLOYEES}

# Casting a postal code to an integer drops its leading zeros, which breaks the fact table's join to
# the location dimension, where it is a string. This spec keeps it as a string on both sides.
ORDERS_WITH_TEXT_POSTAL_CODE = ORDERS.keeping_text("postal_code")

ADDRESS_COLUMNS = ["country_region", "state", "city", "postal_code", "region"]
PRODUCT_COLUMNS = ["product_id", "category", "sub_category", "product_name"]


def stg_orders(raw_orders: DataFrame, strict: bool = False) -> DataFrame:
    """Stage raw orders. Rows that fail a cast are dropped, or raise an error if `strict`."""
    return stage(raw_orders, ORDERS, strict)


def stg_employees(raw_employees: DataFrame, strict: bool = False) -> DataFrame:
    """Stage raw employees. Rows that fail a cast are dropped, or raise an error if `strict`."""
    return stage(raw_employees, EMPLOYEES, strict)


def stage_latest_employees(
    raw_employees: DataFrame, staging: StagingSpec = EMPLOYEES
) -> DataFrame:
    """Stage only the latest employee load, since each load is a full extract."""
    return stage(filter_to_max(raw_employees, "loaded_at"), staging)


def stg_products(raw_orders: DataFrame) -> DataFrame:
    """Return the distinct product attributes and update timestamps in the order feed."""
    return extract_dimension(raw_orders, [*PRODUCT_COLUMNS, "updated_at"])


def stg_location(raw_orders: DataFrame) -> DataFrame:
    """Return the distinct addresses in the order feed as raw strings."""
    return extract_dimension(raw_orders, ADDRESS_COLUMNS)
