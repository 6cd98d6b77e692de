"""Data quality checks for each layer, and reports for diagnosing failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.times import timestamp_literal
from starloom.jobs.publish import read_star
from starloom.operators import star
from starloom.operators.checks import audit, audit_models
from starloom.operators.history import current_view
from starloom.operators.monitoring import profile_text_columns
from starloom.operators.sets import diff_consecutive_batches, union_with_label
from starloom.plans import calendar, quality
from starloom.plans.dimensions import (
    CUSTOMERS,
    EMPLOYEES,
    PRODUCTS,
    TRACKED_DIMENSIONS,
    dim_location,
)
from starloom.plans.staging import (
    stage_latest_employees,
    stg_employees,
    stg_location,
    stg_orders,
)
from starloom.plans.star import FACT_TABLE, FOREIGN_KEYS
from starloom.queries import inputs
from starloom.scratch import materialize_all
from starloom.sources.raw import read_run_times


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check freshness at each run, warning if the latest order timestamp is over 24 hours old."""
    run_times = read_run_times(spark, data_dir)
    return quality.check_order_freshness(inputs.raw_orders(spark, data_dir), run_times)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column per order load: nulls, empty values, lengths and cardinality."""
    return profile_text_columns(inputs.raw_orders(spark, data_dir), ["loaded_at"])


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that fail their staging cast, so they can be fixed at the source."""
    orders = inputs.raw_orders(spark, data_dir)
    employees = inputs.raw_employees(spark, data_dir)
    return quality.find_cast_failures({"orders": orders, "employees": employees})


def employee_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows each employee extract added or removed, comparing ID, name and job columns."""
    compare_columns = ["emp_id", "name", "surname", "level", "job_title", "status"]
    return diff_consecutive_batches(
        inputs.raw_employees(spark, data_dir), "loaded_at", compare_columns
    )


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks declared for the staging layer and report failures."""
    orders = inputs.raw_orders(spark, data_dir)
    employees = inputs.raw_employees(spark, data_dir)
    return audit_models(
        quality.build_staging_models(orders, employees), quality.STAGING_CHECKS
    )


def dimension_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks declared for the published dimensions and report failures."""
    feeds = inputs.read_feeds(spark, data_dir)
    run_times = read_run_times(spark, data_dir)
    histories = {
        dim.history_table: dim.rebuilt_history(feeds, run_times)
        for dim in TRACKED_DIMENSIONS
    }
    models = materialize_all({**histories, "dim_location": dim_location(feeds.orders)})
    models |= {
        dim.current_table: current_view(models[dim.history_table])
        for dim in TRACKED_DIMENSIONS
    }
    refreshed_at = timestamp_literal(max(run_times, default=None))
    models["dim_date"] = calendar.dim_date(spark).withColumn(
        "refreshed_at", refreshed_at
    )
    return audit_models(models, quality.DIMENSION_CHECKS)


def published_fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and referential integrity check failures for the published fact table."""
    tables = read_star(inputs.create_star_warehouse(spark, data_dir))
    return audit(tables[FACT_TABLE], quality.published_fact_checks(tables))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the fact table that have no matching dimension row."""
    tables = read_star(inputs.create_star_warehouse(spark, data_dir))
    return star.find_orphan_keys(tables[FACT_TABLE], FOREIGN_KEYS, tables)


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with nulls in required columns, listing the affected columns."""
    return quality.find_null_violations(inputs.staged_orders(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with a non-positive amount or a ship date before the order date."""
    return quality.rule_violations(inputs.staged_orders(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys in staging, distinguishing redelivered rows from conflicts."""
    employees = stage_latest_employees(inputs.raw_employees(spark, data_dir))
    duplicates = {
        "stg_orders": quality.duplicate_keys(
            inputs.staged_orders(spark, data_dir), "order_id"
        ),
        "stg_employees": quality.duplicate_keys(employees, "emp_id"),
    }
    return union_with_label("model", duplicates)


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses and regions that fail their accepted-values checks, with counts."""
    employees = inputs.raw_employees(spark, data_dir)
    orders = inputs.raw_orders(spark, data_dir)
    checks = {
        "staging_status": (stg_employees(employees), quality.STAGING_STATUS_CHECK),
        "mart_status": (
            EMPLOYEES.extract(stage_latest_employees(employees)),
            quality.MART_STATUS_CHECK,
        ),
        "location_region": (stg_location(orders), quality.LOCATION_REGION_CHECK),
    }
    violations = {
        name: quality.find_unaccepted_values(df, check)
        for name, (df, check) in checks.items()
    }
    return union_with_label("check_name", violations)


def snapshot_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source keys with conflicting attributes; a snapshot keeps only one row per key."""
    raw_orders = inputs.raw_orders(spark, data_dir)
    sources = [
        (CUSTOMERS, stg_orders(raw_orders)),
        (PRODUCTS, raw_orders),
        (EMPLOYEES, stage_latest_employees(inputs.raw_employees(spark, data_dir))),
    ]
    return union_with_label(
        "snapshot",
        {dim.name: quality.find_key_conflicts(dim, df) for dim, df in sources},
    )


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surrogate keys shared by multiple value combinations, which cause join fan-out."""
    return quality.find_key_collisions(inputs.raw_orders(spark, data_dir))
