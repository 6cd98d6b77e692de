"""Published reports over the star schema from an initial build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.publish import (
    DETAIL_VIEW,
    FINANCE,
    FINANCE_VIEW,
    MARTS,
    SUMMARY_TABLE,
    read_star,
    register_tables,
    build_report_query,
)
from starloom.operators.star import Report
from starloom.plans import reports
from starloom.plans.staging import ORDERS_WITH_TEXT_POSTAL_CODE
from starloom.plans.star import FACT_TABLE
from starloom.queries.inputs import build_initial_star, create_star_warehouse
from starloom.sources.catalog import publish_views, read_view
from starloom.sources.warehouse import Warehouse


def fact_agg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the finance summary: sales by year, month and product, with YTD measures."""
    summary = reports.finance_summary(build_initial_star(spark, data_dir))
    return reports.sort_summary(
        Warehouse.scratch(spark).replace(SUMMARY_TABLE, summary)
    )


def summary_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finance summary with YTD measures that do not double-count subtotals."""
    return reports.finance_summary(build_initial_star(spark, data_dir), per_level=True)


def fact_orders_row_level_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of orders with customer, location, date, agent and product attributes."""
    return _read_through_view(
        spark, data_dir, MARTS, DETAIL_VIEW, reports.detail_report()
    )


def detail_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail report with actual ship dates and no orders lost to postal code casts."""
    star = read_star(
        create_star_warehouse(spark, data_dir, staging=ORDERS_WITH_TEXT_POSTAL_CODE)
    )
    return reports.order_detail(star, true_ship_date=True)


def vw_orders_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their agent, product and dates from a view in the finance namespace."""
    return _read_through_view(
        spark, data_dir, FINANCE, FINANCE_VIEW, reports.finance_report()
    )


def report_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orders and sales excluded from the detail report by unmatched dimensions."""
    return reports.dropouts(read_star(create_star_warehouse(spark, data_dir)))


def _read_through_view(
    spark: SparkSession, data_dir: str, layer: str, view: str, report: Report
) -> DataFrame:
    """Write a report's source tables, publish the report as a view over them and read the view."""
    tables = {FACT_TABLE, *[role.table for role in report.roles]}
    warehouse = create_star_warehouse(spark, data_dir, tables)
    query = build_report_query(warehouse, report, register_tables(warehouse, tables))
    publish_views(warehouse, layer, {view: query})
    return read_view(warehouse, layer, view)
