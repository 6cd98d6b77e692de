import pytest
from starloom.jobs.publish import MART_TABLES
from starloom.plans.calendar import TRUE_HOLIDAYS
from starloom.queries.reports import fact_orders_row_level_detail
from tests.odd_tables import write_tables
from tests.support import at, column, employee, order, raw_employees, raw_orders, rows


def get_mart_versions(warehouse):
    return {table: warehouse.version(table) for table in MART_TABLES}


def read_detail_rows(warehouse):
    detail_df = warehouse.spark.table(
        f"{warehouse.name}_marts.fact_orders_row_level_detail"
    )
    return rows(detail_df, "order_id", "customer_name")


def test_detail_view_prunes_year_partitions_and_skips_raw_scan(
    spark, tmp_path, plan_of
):
    orders = [order("A").values(), order("B", order_date="2019-03-05").values()]
    write_tables(
        tmp_path, {"raw_orders": orders, "raw_employees": [employee().values()]}
    )
    year_df = fact_orders_row_level_detail(spark, str(tmp_path)).filter("yr = 2019")
    plan = plan_of(year_df, "formatted")
    (partition_filters,) = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert (
        "order_year" in partition_filters
        and "= 2019" in partition_filters
        and "raw_orders" not in plan
    )
    assert "SortMergeJoin" not in plan
    assert column(year_df, "order_id") == ["B"]
