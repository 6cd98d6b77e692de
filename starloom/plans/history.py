"""Point-in-time queries and change reports over the SCD2 dimension histories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import INTEGER
from starloom.functions.keys import date_from_key
from starloom.functions.measures import money_total
from starloom.functions.times import first_timestamp_at_or_after
from starloom.operators.history import current_view, annotate_versions
from starloom.operators.validity import snapshots_as_of, join_as_of
from starloom.plans.dimensions import CUSTOMERS, EMPLOYEES, PRODUCTS


def join_agent_as_of_order(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Join each order to the version of its agent that was valid at the start of the order date."""
    orders = fact.select(
        "fct_primary_key",
        "order_id",
        date_from_key("order_date_id").alias("order_date"),
        "sales",
        INTEGER.read("emp_id").alias("emp_id"),
    )
    columns = ["last_name", "level", "job_title", "status", "valid_from"]
    order_day_start = F.col("order_date").cast("timestamp_ntz")
    return join_as_of(orders, employees, EMPLOYEES.key, order_day_start, columns)


def sales_by_original_and_current_category(
    orders: DataFrame, products: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Aggregate staged orders by product category as of their first run and by current category.

    Orders are pre-aggregated by product and run so that best sellers do not skew the joins.
    """
    first_run = first_timestamp_at_or_after("loaded_at", run_times)
    totals = orders.groupBy(*PRODUCTS.key, first_run.alias("run_at")).agg(
        F.count("*").alias("orders"), F.sum("sales").alias("sales")
    )
    current_categories = current_view(products).select(
        *PRODUCTS.key, F.col("category").alias("category_now")
    )
    return (
        join_as_of(totals, products, PRODUCTS.key, F.col("run_at"), ["category"])
        .join(current_categories, list(PRODUCTS.key), "left")
        .groupBy(F.col("category").alias("category_then"), "category_now")
        .agg(
            F.sum("orders").alias("order_count"),
            money_total("sales").alias("total_sales"),
        )
    )


def quarter_boundaries(start_date: date, end_date: date) -> list[datetime]:
    """Return the start of each quarter overlapping the range, plus the last one's exclusive end."""
    first, last = (
        day.year * 4 + (day.month - 1) // 3 for day in (start_date, end_date)
    )
    return [
        datetime(quarter // 4, quarter % 4 * 3 + 1, 1)
        for quarter in range(first, last + 2)
    ]


def compute_headcount(
    employees: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Count total and active employees by level as of each timestamp."""
    return (
        snapshots_as_of(employees, as_of_times, "moment")
        .groupBy(F.to_date("moment").alias("as_of"), "level")
        .agg(
            F.count("*").alias("employees"),
            F.count_if(F.col("status") == "A").alias("active_employees"),
        )
    )


def get_changed_customer_versions(customers: DataFrame) -> DataFrame:
    """Return all versions of customers that have changed, each with the previous name."""
    return (
        annotate_versions(customers, CUSTOMERS.key, "customer_name")
        .filter("recency > 1 OR reason != 'first'")
        .replace("changed", "renamed", "reason")
        .selectExpr(
            "customer_id",
            "recency",
            "customer_name",
            "previous_value AS previous_name",
            "reason",
            "valid_from",
            "valid_to",
        )
    )
