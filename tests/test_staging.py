import pytest
from pyspark.errors import SparkRuntimeException
from starloom.jobs.quarantine import quarantine_rejects
from starloom.operators.staging import stage
from starloom.plans.facts import latest_copies
from starloom.plans.staging import (
    ORDERS_WITH_TEXT_POSTAL_CODE,
    stage_latest_employees,
    stg_orders,
)
from starloom.queries.staging import stg_employees
from tests.odd_tables import write_tables
from tests.support import at, column, employee, order, raw_employees, raw_orders, rows


def test_every_row_is_either_staged_or_quarantined_with_its_raw_values(
    spark, warehouse
):
    raw_df = raw_orders(
        spark, order("A"), order("B", sales=None), order("C", sales="$5", quantity="")
    )
    rejected_df = quarantine_rejects(warehouse, "orders", raw_df)
    assert column(stg_orders(raw_df), "order_id") == ["A", "B"]
    assert rows(rejected_df, "sales", "unreadable_columns") == [
        ("$5", "sales,quantity")
    ]


def test_strict_staging_reports_unparseable_value(spark):
    valid_df = raw_orders(spark, order("A"), order("B", sales=None))
    assert stg_orders(valid_df, strict=True).dtypes == stg_orders(valid_df).dtypes
    assert rows(stg_orders(valid_df, strict=True)) == rows(stg_orders(valid_df))
    with pytest.raises(
        SparkRuntimeException, match="Cannot read quantity as bigint: 2.5"
    ):
        stg_orders(raw_orders(spark, order(quantity="2.5")), strict=True).collect()


def test_strict_staging_fails_even_if_invalid_column_is_not_selected(spark):
    staged_df = stg_orders(raw_orders(spark, order(quantity="2.5")), strict=True)
    with pytest.raises(SparkRuntimeException, match="Cannot read quantity"):
        staged_df.select("order_id").count()


def test_postal_codes_can_be_staged_as_strings(spark):
    raw_df = raw_orders(spark, order(postal_code="05401"), order(postal_code="A1B"))
    assert column(stg_orders(raw_df), "postal_code") == [5401]
    assert column(stage(raw_df, ORDERS_WITH_TEXT_POSTAL_CODE), "postal_code") == [
        "05401",
        "A1B",
    ]


def test_unparseable_latest_extract_does_not_fall_back_to_older_extract(spark):
    raw_df = raw_employees(
        spark, employee(loaded_at=at(2)), employee(age="old", loaded_at=at(3))
    )
    assert stage_latest_employees(raw_df).isEmpty()


def test_deduplication_keeps_latest_record_and_amended_order(spark):
    raw_df = raw_orders(
        spark,
        order(row_id="99", updated_at=None),
        order(row_id="9", updated_at=at(4)),
        order(row_id="10", updated_at=at(4), sales="10.001"),
        order(row_id="5", sales="12"),
    )
    assert rows(latest_copies(stg_orders(raw_df)), "sales", "row_id") == [
        (10, 10),
        (12, 5),
    ]


def test_unparseable_employee_rows_are_quarantined_or_fail_strict_staging(
    spark, tmp_path
):
    employees = [employee("7").values(), employee("8", age="old").values()]
    write_tables(tmp_path, {"raw_employees": employees})
    assert column(stg_employees(spark, str(tmp_path)), "emp_id") == [7]
    rejected_rows = rows(
        spark.table("rejected_employees"), "emp_id", "age", "unreadable_columns"
    )
    assert rejected_rows == [("8", "old", "age")]
    with pytest.raises(SparkRuntimeException, match="Cannot read age as bigint: old"):
        stg_employees(spark, str(tmp_path), strict=True).collect()
