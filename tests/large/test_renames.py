from starloom.jobs.corrections import update_titles, rename_customers
from starloom.plans.reconciliation import compute_customer_totals
from starloom.schema import create_local_df
from starloom.scratch import materialize
from starloom.sources.raw import RAW_TABLES
from tests.large.support import SMALL_BYTE_LIMIT, make_wide_orders
from tests.support import assert_same_rows, at, employee, raw_employees, rows


def test_only_orders_of_renamed_customers_are_shuffled(
    spark, warehouse, configure, shuffled
):
    orders = make_wide_orders(spark, customer_id="if(id = 0, NULL, string(id DIV 2))")
    matched = [(1, "1", "A", at(2)), (2, "1", "B", at(3)), (3, "2", None, at(2))]
    unmatched = [(4, None, "C", at(2)), (5, "unknown", "D", at(2))]
    renames = materialize(
        create_local_df(spark, matched + unmatched, RAW_TABLES["customer_renames"])
    )
    warehouse.replace("raw_orders", orders)
    expected = rename_customers(warehouse, renames).collect()
    assert sum(row.updated_at > at(1) for row in expected) == 4

    warehouse.replace("raw_orders", orders)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert shuffled(lambda: rename_customers(warehouse, renames)) < SMALL_BYTE_LIMIT
    assert_same_rows(warehouse.read("raw_orders").collect(), expected)


def test_updates_titles_when_changes_exceed_broadcast_threshold(
    spark, warehouse, as_if_large
):
    employees = [
        employee() | {"emp_id": emp_id, "job_title": "old"} for emp_id in ("1", "2")
    ]
    warehouse.replace("raw_employees", raw_employees(spark, *employees))
    changes = materialize(
        create_local_df(spark, [(1, "2", "new", at(2))], RAW_TABLES["title_changes"])
    )
    updated = update_titles(warehouse, changes)
    assert rows(updated, "emp_id", "job_title") == [("1", "old"), ("2", "new")]


def test_totals_aggregate_only_requested_customers(spark, as_if_large, shuffled):
    def select_sales(orders):
        return orders.selectExpr("ship_mode AS customer_id", "decimal(7) AS sales")

    snapshots = {"before": select_sales(make_wide_orders(spark))}
    totals = compute_customer_totals(
        snapshots, select_sales(make_wide_orders(spark, first=-1, count=3))
    )
    assert shuffled(totals.toArrow) < SMALL_BYTE_LIMIT
    assert rows(totals, "rows_before", "sales_before") == [(0, 0), (1, 7), (1, 7)]
