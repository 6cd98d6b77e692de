from datetime import date
from decimal import Decimal

import pytest

from starloom.plans import reports
from starloom.plans.calendar import dim_date
from starloom.plans.forecast import forecast_orders
from starloom.plans.star import InitialBuildStar
from tests.support import at, employee, make_df, order, raw_employees, raw_orders, rows

RUNNING_MEASURES = [
    "running_total_by_category_by_month_year",
    "avg_sales_by_category",
    "total_sales_by_sub_category_by_year",
    "avg_sales_by_sub_category",
]


@pytest.fixture
def three_sales(spark):
    return make_df(
        spark,
        "order_year int, order_month int, category string, sub_category string, "
        "order_id string, quantity bigint, sales decimal(20,2)",
        (2018, 1, "A", "a", "first", 1, Decimal(10)),
        (2018, 1, "B", "b", "second", 1, Decimal(20)),
        (2018, 2, "A", "a", "third", 1, Decimal(30)),
    )


def make_star(spark, *orders):
    return InitialBuildStar(
        raw_orders(spark, *orders), raw_employees(spark, employee())
    )


def test_running_measures_include_subtotals_by_default(three_sales):
    summary_df = reports.sort_summary(reports.summarize_sales(three_sales))
    assert summary_df.select(
        *reports.SUMMARY_LEVELS, "total_sales", *RUNNING_MEASURES
    ).collect() == [
        (2018, 1, "A", "a", 10, 90, 10, 10, 10),
        (2018, 1, "A", None, 10, 90, 10, 60, 20),
        (2018, 1, "B", "b", 20, 90, 20, 20, 20),
        (2018, 1, "B", None, 20, 90, 20, 60, 20),
        (2018, 1, None, None, 30, 90, 30, 60, 20),
        (2018, 2, "A", "a", 30, 180, 20, 40, 20),
        (2018, 2, "A", None, 30, 180, 20, 120, 24),
        (2018, 2, None, None, 30, 180, 30, 120, 24),
        (2018, None, None, None, 60, 240, 40, 180, 30),
        (None, None, None, None, 60, 60, 60, 60, 60),
    ]


def test_per_level_running_total_equals_year_to_date_sales(three_sales):
    summary_df = reports.summarize_sales(three_sales, per_level=True)
    assert set(rows(summary_df, "order_month", RUNNING_MEASURES[0])) == {
        (1, 30),
        (2, 60),
        (None, 60),
    }


def test_dropouts_flag_unmatched_dimensions_for_orders_missing_from_detail(spark):
    star = make_star(
        spark,
        order("shown", updated_at=at(5), sales_agent_id="007"),
        order("old name", customer_name="Adeline", sales="1"),
        order("leading zero", postal_code="05401", sales="2"),
        order("unknown agent", sales_agent_id="x", sales="3"),
        order("shipped too late", ship_date="2021-01-01", sales="4"),
    )
    assert rows(reports.order_detail(star), "order_id", "emp_id") == [("shown", 7)]
    flags_by_sales = {
        row.total_sales: [flag for flag, value in row.asDict().items() if value is True]
        for row in reports.dropouts(star).collect()
    }
    assert flags_by_sales == {
        10: [],
        1: ["no_customer"],
        2: ["no_location"],
        3: ["no_employee"],
        4: ["no_ship_date"],
    }


def test_ship_date_equals_order_date_unless_true_ship_date_is_set(spark):
    star = make_star(spark, order())
    assert reports.finance_orders(star).first().ship_date == date(2018, 3, 5)
    assert reports.finance_orders(star, true_ship_date=True).first().ship_date == date(
        2018, 3, 8
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    calendar_df = dim_date(spark)
    volume_sql = "CASE WHEN yr = 2020 THEN 9 WHEN weekend_flag = 1 THEN 0 ELSE 4 END"
    orders_df = calendar_df.selectExpr(
        "date_day AS order_date",
        f"explode(array_repeat('East', {volume_sql})) AS region",
    )
    forecast_rows = forecast_orders(orders_df, calendar_df, 2020, ["East"]).collect()
    assert [row.actual_orders for row in forecast_rows] == [9] * 366
    expected = [0 if row.date_day.weekday() >= 5 else 4 for row in forecast_rows]
    assert [row.predicted_orders for row in forecast_rows] == pytest.approx(
        expected, abs=1e-6
    )
