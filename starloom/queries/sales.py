"""Sales analysis over the star schema from an initial build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.publish import DASHBOARD_TABLE, read_star
from starloom.operators.dedupe import extract_dimension
from starloom.operators.linking import assign_connected_groups
from starloom.plans import calendar, sales
from starloom.plans.dimensions import PRODUCTS
from starloom.plans.facts import latest_copies
from starloom.plans.forecast import forecast_orders
from starloom.queries.inputs import (
    build_initial_star,
    raw_orders,
    staged_orders,
    create_star_warehouse,
)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard KPIs by month, region and category."""
    warehouse = create_star_warehouse(spark, data_dir)
    kpis = sales.dashboard_kpis(read_star(warehouse))
    return warehouse.replace(DASHBOARD_TABLE, kpis)


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per category, with trailing and year-to-date totals."""
    return sales.daily_sales_series(build_initial_star(spark, data_dir))


def holiday_weekend_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales per calendar day across holidays, weekends and business days."""
    return sales.holiday_weekend_sales(build_initial_star(spark, data_dir))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-to-ship lead times in calendar and business days, by year and ship mode."""
    return sales.shipping_lead_times(build_initial_star(spark, data_dir))


def agent_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sales agents by sales within each quarter."""
    return sales.agent_sales_ranking(build_initial_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per year, region and category."""
    return sales.top_products(
        read_star(create_star_warehouse(spark, data_dir)), count=10
    )


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales per category with the same month of the previous year."""
    return sales.sales_year_over_year(build_initial_star(spark, data_dir))


def approx_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct customer counts at each rollup level of the finance summary."""
    return sales.customer_rollup(build_initial_star(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of order value by year and category."""
    return sales.sales_quantiles(build_initial_star(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link products across name and ID changes, which the dimension history treats as unrelated."""
    products = extract_dimension(raw_orders(spark, data_dir), PRODUCTS.key).dropna()
    return assign_connected_groups(products, "product_id", "product_name")


def daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per region for the date dimension's final year from prior years."""
    orders = latest_copies(staged_orders(spark, data_dir))
    return forecast_orders(orders, calendar.dim_date(spark), calendar.LAST_DAY.year)
