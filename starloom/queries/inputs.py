"""Input helpers shared by the query modules."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.staging import StagingSpec
from starloom.plans.facts import order_year
from starloom.plans.feeds import Feeds
from starloom.plans.staging import ORDERS, stg_orders
from starloom.plans.star import FACT_TABLE, STAR_TABLES, InitialBuildStar
from starloom.scratch import create_scratch_folder
from starloom.session import run_concurrently
from starloom.sources.landing import write_deliveries
from starloom.sources.raw import RAW_TABLES, read_table, table_path
from starloom.sources.warehouse import TableVersion, Warehouse

FILE_LINE_TABLES = {"orders": "order_file_lines", "employees": "employee_file_lines"}


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_orders")


def raw_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_employees")


def read_file_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the archived lines of a feed's CSV deliveries."""
    return read_table(spark, data_dir, FILE_LINE_TABLES[feed])


def create_landing_area(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = FILE_LINE_TABLES
) -> str:
    """Write the feeds' archived deliveries as CSV to a scratch landing area and return its path."""
    landing_dir = create_scratch_folder(spark)
    write_tasks = [
        partial(
            write_deliveries,
            read_file_lines(spark, data_dir, feed),
            f"{landing_dir}/{feed}",
        )
        for feed in feeds
    ]
    run_concurrently(spark, *write_tasks)
    return landing_dir


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg_orders(raw_orders(spark, data_dir))


def build_initial_star(
    spark: SparkSession, data_dir: str, staging: StagingSpec = ORDERS
) -> InitialBuildStar:
    return InitialBuildStar(
        raw_orders(spark, data_dir), raw_employees(spark, data_dir), staging
    )


def create_star_warehouse(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str] = STAR_TABLES,
    staging: StagingSpec = ORDERS,
) -> Warehouse:
    """Create a scratch warehouse containing the given tables from `build_initial_star`.

    Intended for reports that join many tables.
    """
    warehouse = Warehouse.scratch(spark)
    star = build_initial_star(spark, data_dir, staging)

    def write_table(table: str) -> None:
        warehouse.replace(
            table, star[table], order_year() if table == FACT_TABLE else None
        )

    run_concurrently(spark, *[partial(write_table, table) for table in tables])
    return warehouse


def get_raw_table_version(data_dir: str, table: str) -> TableVersion:
    """Return a warehouse `TableVersion` that points to a raw table in `data_dir`."""
    return TableVersion(RAW_TABLES[table], (table_path(data_dir, table),))


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    deletions = read_table(spark, data_dir, "order_deletions")
    return Feeds(raw_orders(spark, data_dir), raw_employees(spark, data_dir), deletions)


def create_warehouse_with_copy(
    spark: SparkSession, data_dir: str, table: str
) -> Warehouse:
    """Create a scratch warehouse with a shallow clone of a raw table.

    Warehouse files are immutable, so the clone can share the source files until it is replaced.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.commit({table: get_raw_table_version(data_dir, table)})
    return warehouse
