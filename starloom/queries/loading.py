"""Ingestion of CSV deliveries into raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.corrections import rename_customers
from starloom.jobs.load import load_feed, load_landing, read_ledger, read_raw_table
from starloom.operators.ordering import preview
from starloom.operators.sets import union_with_label
from starloom.queries import inputs
from starloom.scratch import materialize, create_scratch_folder
from starloom.session import run_concurrently
from starloom.sources import csv
from starloom.sources.landing import (
    DELIVERY_KEY,
    first_line_numbers,
    list_deliveries,
    write_deliveries,
)
from starloom.sources.raw import FEED_FIELDS, read_table
from starloom.sources.warehouse import Warehouse


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each order CSV file atomically and only once, then return the raw table."""
    return _load_twice(spark, data_dir, "orders")


def load_employee_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each employee CSV file atomically and only once, then return the raw table."""
    return _load_twice(spark, data_dir, "employees")


def file_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of each delivery: loaded, rejected or skipped as already loaded."""
    landing_dir = inputs.create_landing_area(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_landing(warehouse, landing_dir)
    reopened_warehouse = warehouse.reopened()
    load_landing(reopened_warehouse, landing_dir)
    return read_ledger(reopened_warehouse)


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed CSV line that would cause its file to be rejected, with the reason."""

    def find_bad_lines(feed: str) -> DataFrame:
        lines = inputs.read_file_lines(spark, data_dir, feed)
        bad_lines = csv.bad_lines(
            csv.parse_lines(lines.filter(~csv.is_blank()), FEED_FIELDS[feed])
        )
        headers = first_line_numbers(lines).withColumnRenamed(
            "first_line_no", "line_no"
        )
        return bad_lines.join(headers, headers.columns, "left_anti")

    return union_with_label(
        "feed", {feed: find_bad_lines(feed) for feed in FEED_FIELDS}
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return header fields that differ from the raw schema and would load into the wrong column."""
    drift_by_feed = {
        feed: csv.detect_header_drift(
            inputs.read_file_lines(spark, data_dir, feed), fields
        )
        for feed, fields in FEED_FIELDS.items()
    }
    return union_with_label("feed", drift_by_feed)


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing area files and their sizes, keeping only the latest delivery of each file."""
    landing_dir = create_scratch_folder(spark)

    def write_and_list_files(feed: str) -> DataFrame:
        lines = inputs.read_file_lines(spark, data_dir, feed)
        latest = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
        write_deliveries(
            lines.join(materialize(latest), DELIVERY_KEY), f"{landing_dir}/{feed}"
        )
        return list_deliveries(spark, f"{landing_dir}/{feed}").drop("arrived_at")

    listings = run_concurrently(
        spark, *[partial(write_and_list_files, feed) for feed in FEED_FIELDS]
    )
    return union_with_label("feed", dict(zip(FEED_FIELDS, listings)))


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 raw rows from each order load."""
    return preview(inputs.raw_orders(spark, data_dir), ["loaded_at"], count=20)


def apply_customer_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders table after applying the requested customer renames."""
    warehouse = inputs.create_warehouse_with_copy(spark, data_dir, "raw_orders")
    return rename_customers(warehouse, read_table(spark, data_dir, "customer_renames"))


def _load_twice(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Load a feed twice to exercise idempotency; the second run finds no new files."""
    feed_dir = f"{inputs.create_landing_area(spark, data_dir, [feed])}/{feed}"
    warehouse = Warehouse.scratch(spark)
    load_feed(warehouse, feed, feed_dir)
    load_feed(warehouse, feed, feed_dir)
    return read_raw_table(warehouse, feed)
