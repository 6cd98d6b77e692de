"""Bulk corrections to the stored raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.corrections import apply_corrections
from starloom.sources.warehouse import Warehouse


def rename_customers(warehouse: Warehouse, renames: DataFrame) -> DataFrame:
    """Update each listed customer's orders with the latest `new_name` and its change timestamp."""
    corrected_df = apply_corrections(
        warehouse.read("raw_orders"),
        renames,
        key=["customer_id"],
        sets={"customer_name": "new_name"},
        order_by=["changed_at", "rename_id"],
    )
    return warehouse.replace("raw_orders", corrected_df)


def update_titles(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Update each listed employee with the latest `new_title` and its change timestamp.

    Only the latest extract is corrected. Older extracts are kept as a record of what was received.
    """
    employees_df = warehouse.read("raw_employees")
    corrected_df = apply_corrections(
        employees_df,
        changes.withColumn(
            "loaded_at", employees_df.agg({"loaded_at": "max"}).scalar()
        ),
        key=["emp_id", "loaded_at"],
        sets={"job_title": "new_title"},
        order_by=["changed_at", "change_id"],
    )
    return warehouse.replace("raw_employees", corrected_df)
