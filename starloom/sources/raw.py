"""Declared schemas and Parquet readers for the raw tables."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import to_ddl
from starloom.sources.landing import LINES_SCHEMA

# Fields of the two CSV feeds, in file order. All except `updated_at` remain strings until staging.
ORDER_FIELDS = {
    "row_id": "string",
    "order_id": "string",
    "order_date": "string",
    "ship_date": "string",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "sales_agent_id": "string",
    "country_region": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": "string",
    "quantity": "string",
    "cost_percent": "string",
    "updated_at": "timestamp_ntz",
}
EMPLOYEE_FIELDS = {
    "emp_id": "string",
    "name": "string",
    "surname": "string",
    "level": "string",
    "state": "string",
    "age": "string",
    "hire_date": "string",
    "job_title": "string",
    "status": "string",
    "updated_at": "timestamp_ntz",
}
FEED_FIELDS = {"orders": ORDER_FIELDS, "employees": EMPLOYEE_FIELDS}

RAW_TABLES = {
    "raw_orders": {**ORDER_FIELDS, "loaded_at": "timestamp_ntz"},
    "raw_employees": {**EMPLOYEE_FIELDS, "loaded_at": "timestamp_ntz"},
    "order_deletions": {"order_id": "string", "deleted_at": "timestamp_ntz"},
    "build_runs": {"run_at": "timestamp_ntz", "full_refresh": "boolean"},
    "customer_renames": {
        "rename_id": "bigint",
        "customer_id": "string",
        "new_name": "string",
        "changed_at": "timestamp_ntz",
    },
    "title_changes": {
        "change_id": "bigint",
        "emp_id": "string",
        "new_title": "string",
        "changed_at": "timestamp_ntz",
    },
    "order_file_lines": LINES_SCHEMA,
    "employee_file_lines": LINES_SCHEMA,
}


class Run(NamedTuple):
    """A scheduled build. Jobs use `run_at` instead of wall-clock time so they are reproducible."""

    run_at: datetime
    full_refresh: bool = False


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(to_ddl(RAW_TABLES[table])).parquet(
        table_path(data_dir, table)
    )


def read_schedule(spark: SparkSession, data_dir: str) -> list[Run]:
    """Collect the builds in run order. There is one row per build, regardless of data volume."""
    return sorted(
        Run(*row) for row in read_table(spark, data_dir, "build_runs").collect()
    )


def read_run_times(spark: SparkSession, data_dir: str) -> list[datetime]:
    return [run.run_at for run in read_schedule(spark, data_dir)]
