"""Staging queries that cast and deduplicate the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.quarantine import quarantine_rejects
from starloom.plans import staging
from starloom.plans.facts import latest_copies
from starloom.queries import inputs
from starloom.sources.catalog import publish_temp_view
from starloom.sources.warehouse import Warehouse


def stg_orders(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Publish typed orders as the view `stg_orders` and unparseable rows as `rejected_orders`."""
    raw_df = inputs.raw_orders(spark, data_dir)
    return _publish("orders", raw_df, staging.stg_orders(raw_df, strict))


def stg_employees(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish typed employees as the view `stg_employees` and rejects as `rejected_employees`."""
    raw_df = inputs.raw_employees(spark, data_dir)
    return _publish("employees", raw_df, staging.stg_employees(raw_df, strict))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product descriptions in the order feed, with their update timestamps."""
    return staging.stg_products(inputs.raw_orders(spark, data_dir))


def stg_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct addresses in the order feed."""
    return staging.stg_location(inputs.raw_orders(spark, data_dir))


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged orders, keeping the latest copy of each re-sent row."""
    return latest_copies(inputs.staged_orders(spark, data_dir))


def _publish(feed: str, raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    rejected_df = quarantine_rejects(
        Warehouse.scratch(raw_df.sparkSession), feed, raw_df
    )
    publish_temp_view(rejected_df, f"rejected_{feed}")
    return publish_temp_view(staged_df, f"stg_{feed}")
