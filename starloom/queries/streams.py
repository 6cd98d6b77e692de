"""Run each streaming job over a full table in several batches, stopping after each batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import timestamp_literal
from starloom.jobs.load import read_raw_table
from starloom.plans.staging import ORDERS, stage_latest_employees
from starloom.queries import inputs
from starloom.scratch import materialize, create_scratch_folder
from starloom.sources.landing import write_deliveries
from starloom.sources.warehouse import Warehouse
from starloom.streaming import orders
from starloom.streaming.employees import keep_employee_history, read_employee_history
from starloom.streaming.ingest import ingest_files
from starloom.streaming.replay import replay


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw orders through a file stream, landing the earlier half of the deliveries first."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = create_scratch_folder(spark)
    lines = inputs.read_file_lines(spark, data_dir, "orders")
    median_arrival = timestamp_literal(
        lines.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    )
    is_early = F.col("arrived_at") <= median_arrival
    job = ingest_files(warehouse, "orders", landing_dir)
    for arrival_filter in (is_early, ~is_early):
        write_deliveries(lines.filter(arrival_filter), landing_dir)
        job.drain()
    return read_raw_table(warehouse, "orders")


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream that contains re-sent rows, returning each order once."""
    warehouse = Warehouse.scratch(spark)
    raw_df = _read_pruned_orders(spark, data_dir, "order_id", "ship_mode", "loaded_at")
    replay(raw_df, partial(orders.pass_orders_once, warehouse), in_order_of="loaded_at")
    return orders.read_result(warehouse, orders.DISTINCT_ORDERS)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order stream into the fact table, keeping the last updated row per order."""
    warehouse = Warehouse.scratch(spark)
    replay(inputs.raw_orders(spark, data_dir), partial(orders.keep_fact, warehouse))
    return orders.read_result(warehouse, orders.LIVE_FACT)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream into daily sales by ship mode, counting re-sent rows once."""
    warehouse = Warehouse.scratch(spark)
    raw_df = _read_pruned_orders(spark, data_dir, "order_id", "ship_mode", "loaded_at")
    replay(raw_df, partial(orders.keep_daily_sales, warehouse), in_order_of="loaded_at")
    return orders.read_result(warehouse, orders.DAILY_SALES)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of the order stream: unreadable rows, missing ids, bad amounts, unknown agents."""
    warehouse = Warehouse.scratch(spark)
    employees_df = stage_latest_employees(inputs.raw_employees(spark, data_dir))
    employee_ids_df = materialize(employees_df.select("emp_id").distinct())
    raw_df = _read_pruned_orders(
        spark, data_dir, "order_id", "sales_agent_id", "updated_at", "loaded_at"
    )
    replay(raw_df, partial(orders.keep_load_quality, warehouse, employee_ids_df))
    return orders.read_result(warehouse, orders.LOAD_QUALITY)


def stream_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build employee history from a stream of partial batches, one version per update timestamp."""
    warehouse = Warehouse.scratch(spark)
    replay(
        inputs.raw_employees(spark, data_dir), partial(keep_employee_history, warehouse)
    )
    return read_employee_history(warehouse)


def _read_pruned_orders(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read only the typed columns and `extra_columns` of the raw orders, to reduce replay I/O."""
    return inputs.raw_orders(spark, data_dir).select(*ORDERS.types, *extra_columns)
