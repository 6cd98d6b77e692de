"""Published reports: row-level order detail, the finance view and the finance summary.

Reports join to the current dimensions, so orders that reference a superseded customer name or
product category are excluded. `dropouts` quantifies the excluded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import MONEY_TOTAL_TYPE, money_total, rounded_average
from starloom.operators.rollup import Measure, rollup_summary, up_to_period
from starloom.operators.star import Report, flag_missing
from starloom.plans.star import (
    CUSTOMER,
    EMPLOYEE,
    FACT_TABLE,
    LOCATION,
    ORDER_DATE,
    PRODUCT,
    SHIP_DATE,
    Star,
    StoredStar,
)

SUMMARY_LEVELS = ["order_year", "order_month", "category", "sub_category"]

_SALE_COLUMNS = [
    "fact.ship_mode",
    *EMPLOYEE.columns("emp_id", "first_name", "last_name", "job_title"),
    *PRODUCT.columns("product_name", "category", "sub_category"),
    *[f"fact.{name}" for name in ("sales", "quantity", "cost_percent", "updated_at")],
]


def detail_report(true_ship_date: bool = False) -> Report:
    """Define the report of orders with customer, location, date, agent and product attributes.

    By default `ship_date` holds the order date, matching the published report. Set
    `true_ship_date` to use the actual ship date.
    """
    return Report(
        # Joins that replace a hashed key with shorter text come before those that widen the row.
        roles=[ORDER_DATE, SHIP_DATE, LOCATION, CUSTOMER, PRODUCT, EMPLOYEE],
        columns=[
            "fact.order_id",
            *CUSTOMER.columns("customer_id", "customer_name"),
            *LOCATION.columns(
                "country_region", "region", "state", "city", "postal_code"
            ),
            *ORDER_DATE.columns("yr", "mth"),
            *_date_columns(true_ship_date),
            *ORDER_DATE.columns("day_name", "quarter_of_yr"),
            *ORDER_DATE.columns(
                order_placed_on_weekend="weekend_flag",
                order_placed_on_holiday="holiday_flag",
            ),
            *_SALE_COLUMNS,
        ],
    )


def finance_report(true_ship_date: bool = False) -> Report:
    """Define the report of orders with date, agent and product attributes.

    See `detail_report` for how `ship_date` is populated.
    """
    return Report(
        roles=[ORDER_DATE, SHIP_DATE, EMPLOYEE, PRODUCT],
        columns=["fact.order_id", *_date_columns(true_ship_date), *_SALE_COLUMNS],
    )


def order_detail(star: Star, true_ship_date: bool = False) -> DataFrame:
    """Return the rows of `detail_report`."""
    report = detail_report(true_ship_date)
    join_dimensions = (
        report.stored_rows if isinstance(star, StoredStar) else report.rows
    )
    return join_dimensions(star[FACT_TABLE], star)


def finance_orders(star: Star, true_ship_date: bool = False) -> DataFrame:
    """Return the rows of `finance_report`."""
    return finance_report(true_ship_date).rows(star[FACT_TABLE], star)


def product_sales(star: Star) -> DataFrame:
    """Return orders for current products with an order date in the date dimension."""
    report = Report(
        roles=[ORDER_DATE, PRODUCT],
        columns=[
            *ORDER_DATE.columns("date_day", order_year="yr", order_month="mth"),
            *PRODUCT.columns("category", "sub_category"),
            "fact.*",
        ],
    )
    return report.rows(star[FACT_TABLE], star)


def finance_summary(star: Star, per_level: bool = False) -> DataFrame:
    """Build the finance summary by applying `summarize_sales` to `product_sales`."""
    return summarize_sales(product_sales(star), per_level)


def summarize_sales(sales: DataFrame, per_level: bool = False) -> DataFrame:
    """Roll up sales by `SUMMARY_LEVELS` and add four year-to-date measures.

    By default the year-to-date measures include subtotal rows, matching the published report, so
    each sale is counted once per level. With `per_level` the windows are also partitioned by
    `rollup_level`, which is added to the output. In both cases the windows run over a year's
    aggregated rows rather than its individual orders.
    """
    totals = rollup_summary(
        sales,
        SUMMARY_LEVELS,
        {
            "total_orders": Measure(F.count("order_id")),
            "total_quantity": Measure(F.sum("quantity")),
            "quantities": Measure(F.count("quantity")),
            "amount": Measure(F.sum("sales")),
            "amounts": Measure(F.count("sales")),
        },
    )
    level_columns = ["rollup_level"] if per_level else []

    def ytd(aggregate: Column, *partition_by: str) -> Column:
        return aggregate.over(
            up_to_period([*level_columns, "order_year", *partition_by], "order_month")
        )

    def ytd_average(partition_by: str) -> Column:
        total = ytd(F.sum("amount"), partition_by)
        count = ytd(F.count("amount"), partition_by)
        return rounded_average(total, count, 2).cast(MONEY_TOTAL_TYPE)

    mean_quantity = rounded_average(F.col("total_quantity"), F.col("quantities"), 1)
    mean_sales = rounded_average(F.col("amount"), F.col("amounts"), 2)
    return totals.select(
        *level_columns,
        *SUMMARY_LEVELS,
        "total_orders",
        "total_quantity",
        mean_quantity.cast("decimal(20,1)").alias("avg_quantity_per_order"),
        F.col("amount").cast(MONEY_TOTAL_TYPE).alias("total_sales"),
        mean_sales.cast("decimal(20,2)").alias("average_sales_per_order"),
        ytd(F.sum("amount")).alias("running_total_by_category_by_month_year"),
        ytd_average("category").alias("avg_sales_by_category"),
        ytd(F.sum("amount"), "sub_category").alias(
            "total_sales_by_sub_category_by_year"
        ),
        ytd_average("sub_category").alias("avg_sales_by_sub_category"),
    )


def sort_summary(summary: DataFrame) -> DataFrame:
    """Sort the summary so that each subtotal follows the rows it aggregates."""
    return summary.orderBy(*map(F.asc_nulls_last, SUMMARY_LEVELS))


def dropouts(star: Star) -> DataFrame:
    """Aggregate fact row counts and sales by which detail report dimensions are unmatched."""
    roles = [CUSTOMER, PRODUCT, LOCATION, EMPLOYEE, ORDER_DATE, SHIP_DATE]
    return (
        flag_missing(star[FACT_TABLE], roles, star)
        .groupBy(*[f"no_{role.name}" for role in roles])
        .agg(F.count("*").alias("fact_rows"), money_total("sales").alias("total_sales"))
    )


def _date_columns(true_ship_date: bool) -> list[str]:
    ship_role = SHIP_DATE if true_ship_date else ORDER_DATE
    return [
        *ORDER_DATE.columns(order_date="date_day"),
        *ship_role.columns(ship_date="date_day"),
    ]
