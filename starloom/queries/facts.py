"""Order fact table queries: full builds, incremental loads, backfills and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import facts as jobs
from starloom.jobs.corrections import rename_customers
from starloom.jobs.quarantine import publish_valid_facts
from starloom.plans import facts, monthly, reconciliation
from starloom.plans.staging import stg_orders
from starloom.plans.star import FACT_TABLE
from starloom.queries import inputs
from starloom.session import run_concurrently
from starloom.sources.raw import read_run_times, read_table
from starloom.sources.warehouse import Warehouse


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order fact table, built from the full feed."""
    fact = facts.fact_orders(inputs.staged_orders(spark, data_dir))
    return Warehouse.scratch(spark).replace(FACT_TABLE, fact)


def fact_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after all scheduled incremental loads, upserting by fact key."""
    warehouse, _ = _run_incremental_loads(spark, data_dir, jobs.BY_FACT_KEY)
    return jobs.read_working_fact(warehouse)


def fact_upsert_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after all scheduled incremental loads, upserting by order ID."""
    warehouse, _ = _run_incremental_loads(spark, data_dir, jobs.BY_ORDER)
    return jobs.read_working_fact(warehouse)


def weekly_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a full refresh adds to or removes from the incrementally loaded fact table."""
    warehouse, source = _run_incremental_loads(spark, data_dir, jobs.BY_FACT_KEY)
    return jobs.refresh_and_compare(warehouse, source)


def fact_backfill_year(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Return the incrementally loaded fact table after backfilling one order year from source."""
    warehouse, _ = _run_incremental_loads(spark, data_dir, jobs.BY_FACT_KEY)
    if run_times := read_run_times(spark, data_dir):
        jobs.backfill_year(
            warehouse, inputs.read_feeds(spark, data_dir), run_times[-1], year
        )
    return jobs.read_working_fact(warehouse)


def high_water_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows included and excluded by the high-water mark in each incremental run."""
    run_times = read_run_times(spark, data_dir)
    return reconciliation.build_high_water_report(
        inputs.read_feeds(spark, data_dir), run_times
    )


def monthly_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly totals, refreshed with each fact table upsert by order ID."""
    warehouse = Warehouse.scratch(spark)
    feeds = inputs.read_feeds(spark, data_dir)
    for run_at in read_run_times(spark, data_dir):
        jobs.load_fact_and_totals(warehouse, feeds.orders_at(run_at), run_at)
    return warehouse.read(jobs.MONTHLY_TABLE, if_missing=monthly.SCHEMA)


def rename_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order and sales totals for renamed customers across three fact table states.

    Totals are computed before the rename, after an incremental load and after a full refresh.
    """
    warehouse = inputs.create_warehouse_with_copy(spark, data_dir, "raw_orders")
    renames = read_table(spark, data_dir, "customer_renames")
    original_orders = stg_orders(warehouse.read("raw_orders"))
    _, updated_orders = run_concurrently(
        spark,
        lambda: jobs.refresh_fact(warehouse, original_orders),
        lambda: stg_orders(rename_customers(warehouse, renames)),
    )
    fact_states = {"before": jobs.read_working_fact(warehouse)}
    _, pending_refresh = run_concurrently(
        spark,
        lambda: jobs.load_fact(warehouse, updated_orders),
        lambda: jobs.prepare_refresh(warehouse, updated_orders),
    )
    fact_states["incremental"] = jobs.read_working_fact(warehouse)
    warehouse.commit(pending_refresh)
    fact_states["refreshed"] = jobs.read_working_fact(warehouse)
    return reconciliation.compute_customer_totals(fact_states, renames)


def fact_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined fact rows with the checks each one failed."""
    fact = facts.fact_orders(inputs.staged_orders(spark, data_dir))
    return publish_valid_facts(Warehouse.scratch(spark), fact)


def _run_incremental_loads(
    spark: SparkSession, data_dir: str, grain: jobs.Grain
) -> tuple[Warehouse, DataFrame]:
    """Run all scheduled incremental loads and return the warehouse and the last load's source."""
    warehouse = Warehouse.scratch(spark)
    feeds = inputs.read_feeds(spark, data_dir)
    source = feeds.staged_orders.limit(0)
    for run_at in read_run_times(spark, data_dir):
        source = feeds.orders_at(run_at)
        jobs.load_fact(warehouse, source, grain)
    return warehouse, source
