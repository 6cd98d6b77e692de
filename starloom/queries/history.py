"""Queries over the SCD2 dimension histories.

Each history is rebuilt from the feeds in a single pass, since these queries write no tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.history import change_log, integrity_report
from starloom.operators.sets import union_with_label
from starloom.plans import calendar, history
from starloom.plans.dimensions import (
    CUSTOMERS,
    EMPLOYEES,
    EMPLOYEES_BY_CHECK,
    PRODUCTS,
    TRACKED_DIMENSIONS,
    Dimension,
)
from starloom.plans.facts import fact_orders, latest_copies
from starloom.queries import inputs
from starloom.sources.raw import read_run_times


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each history for one open version per key and no overlaps, and report any gaps."""
    feeds = inputs.read_feeds(spark, data_dir)
    run_times = read_run_times(spark, data_dir)
    reports = {
        dimension.name: integrity_report(
            dimension.rebuilt_history(feeds, run_times), dimension.key
        )
        for dimension in TRACKED_DIMENSIONS
    }
    return union_with_label("snapshot", reports)


def orders_with_agent_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the version of its sales agent valid as of the order date."""
    fact = fact_orders(inputs.staged_orders(spark, data_dir))
    return history.join_agent_as_of_order(fact, _history(spark, data_dir, EMPLOYEES))


def sales_by_category_as_was(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by each product's category at order load time and its current category."""
    run_times = read_run_times(spark, data_dir)
    product_history = PRODUCTS.rebuilt_history(
        inputs.read_feeds(spark, data_dir), run_times
    )
    orders = latest_copies(inputs.staged_orders(spark, data_dir))
    return history.sales_by_original_and_current_category(
        orders, product_history, run_times
    )


def active_headcount_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and active headcount by level at each calendar quarter boundary."""
    as_of_times = history.quarter_boundaries(calendar.FIRST_DAY, calendar.LAST_DAY)
    return history.compute_headcount(_history(spark, data_dir, EMPLOYEES), as_of_times)


def customer_version_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each customer that has changed, numbered from newest to oldest."""
    return history.get_changed_customer_versions(_history(spark, data_dir, CUSTOMERS))


def employee_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level employee changes, such as promotions, transfers and status changes."""
    employee_history = _history(spark, data_dir, EMPLOYEES_BY_CHECK)
    return change_log(employee_history, EMPLOYEES.key, EMPLOYEES.attributes)


def _history(spark: SparkSession, data_dir: str, dimension: Dimension) -> DataFrame:
    return dimension.rebuilt_history(
        inputs.read_feeds(spark, data_dir), read_run_times(spark, data_dir)
    )
