"""Dimension extracts, snapshots and published dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.corrections import update_titles
from starloom.jobs.publish import prepare_calendar
from starloom.jobs.snapshots import (
    SNAPSHOT_REPORT,
    backfill_snapshot,
    dimension_tables,
    merge_snapshot,
    take_snapshots,
)
from starloom.plans import calendar, dimensions
from starloom.plans.dimensions import (
    CUSTOMERS,
    EMPLOYEES,
    EMPLOYEES_BY_CHECK,
    PRODUCTS,
    Dimension,
)
from starloom.plans.staging import stage_latest_employees
from starloom.queries import inputs
from starloom.schema import create_local_df
from starloom.sources.raw import read_run_times, read_table
from starloom.sources.warehouse import Warehouse


def customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one keyed row per customer, with the name from their latest order row."""
    return CUSTOMERS.keyed_extract(inputs.staged_orders(spark, data_dir))


def product_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one keyed row per product ID and name, with categories from its latest order row."""
    return PRODUCTS.keyed_extract(inputs.raw_orders(spark, data_dir))


def employee_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one keyed row per employee in the latest employee extract."""
    return EMPLOYEES.keyed_extract(
        stage_latest_employees(inputs.raw_employees(spark, data_dir))
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the location dimension: each order address with its surrogate key."""
    locations = dimensions.dim_location(inputs.raw_orders(spark, data_dir))
    return Warehouse.scratch(spark).replace("dim_location", locations)


def dim_date(
    spark: SparkSession,
    data_dir: str,
    start_date: date = calendar.FIRST_DAY,
    end_date: date = calendar.LAST_DAY,
) -> DataFrame:
    """Write and return the validated date dimension, timestamped with the latest run time."""
    warehouse = Warehouse.scratch(spark)
    refreshed_at = max(read_run_times(spark, data_dir), default=None)
    warehouse.commit(
        {"dim_date": prepare_calendar(warehouse, refreshed_at, start_date, end_date)}
    )
    return warehouse.read("dim_date")


def dim_date_true_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension covering all order and ship dates, with correct floating holidays."""
    return calendar.build_calendar_for_orders(
        inputs.staged_orders(spark, data_dir), calendar.TRUE_HOLIDAYS
    )


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD2 history of customer names after all scheduled runs."""
    return _history_after_all_runs(spark, data_dir, CUSTOMERS)


def dim_products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD2 history of product categories after all scheduled runs."""
    return _history_after_all_runs(spark, data_dir, PRODUCTS)


def dim_employees_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the timestamp-based SCD2 employee history after all scheduled runs."""
    return _history_after_all_runs(spark, data_dir, EMPLOYEES)


def employee_history_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD2 employee history using the check strategy.

    Comparing column values detects changes that did not update the timestamp.
    """
    return _history_after_all_runs(spark, data_dir, EMPLOYEES_BY_CHECK)


def dim_customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current version of each customer."""
    return _current_after_backfill(spark, data_dir, CUSTOMERS)


def dim_products_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current version of each product."""
    return _current_after_backfill(spark, data_dir, PRODUCTS)


def dim_employees_current(
    spark: SparkSession, data_dir: str, active_only: bool = False
) -> DataFrame:
    """Write and return the current version of each employee.

    If `active_only` is set, return only employees with status A.
    """
    current = _current_after_backfill(spark, data_dir, EMPLOYEES)
    return dimensions.active_employees(current) if active_only else current


def snapshot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, changed, unchanged and closed records per scheduled run and snapshot."""
    feeds = inputs.read_feeds(spark, data_dir)
    run_times = read_run_times(spark, data_dir)
    reports = take_snapshots(Warehouse.scratch(spark), feeds, *run_times)
    return create_local_df(spark, reports, SNAPSHOT_REPORT)


def title_change_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested title changes, take another snapshot and return the employee history."""
    warehouse = inputs.create_warehouse_with_copy(spark, data_dir, "raw_employees")
    run_times = read_run_times(spark, data_dir)
    backfill_snapshot(
        warehouse, inputs.read_feeds(spark, data_dir), EMPLOYEES, run_times
    )

    changes = read_table(spark, data_dir, "title_changes")
    extract = EMPLOYEES.extract(
        stage_latest_employees(update_titles(warehouse, changes))
    )
    last_changed_at = changes.agg(F.max("changed_at")).first()[0]
    run_at = max(filter(None, [*run_times, last_changed_at]), default=None)
    if run_at is not None:
        merge_snapshot(warehouse, EMPLOYEES, extract, run_at)
    warehouse.commit(dimension_tables(warehouse, EMPLOYEES))
    return warehouse.read(EMPLOYEES.history_table)


def _history_after_all_runs(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    run_times = read_run_times(spark, data_dir)
    take_snapshots(
        warehouse,
        inputs.read_feeds(spark, data_dir),
        *run_times,
        dimensions=[dimension],
    )
    warehouse.commit(dimension_tables(warehouse, dimension))
    return warehouse.read(dimension.history_table)


def _current_after_backfill(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    run_times = read_run_times(spark, data_dir)
    backfill_snapshot(
        warehouse, inputs.read_feeds(spark, data_dir), dimension, run_times
    )
    warehouse.commit(dimension_tables(warehouse, dimension))
    return warehouse.read(dimension.current_table)
