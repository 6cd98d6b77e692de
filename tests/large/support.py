"""Synthetic orders with a wide, incompressible text column that stands out in shuffle metrics."""

from pyspark.sql import functions as F

from starloom.functions.times import timestamp_literal
from starloom.plans.facts import order_year
from starloom.plans.star import FACT_TABLE, InitialBuildStar
from starloom.scratch import materialize
from tests.support import at, employee, order, raw_employees

ORDER_COUNT = 4_000
# A full shuffle of the orders writes over 256 bytes per row.
SMALL_BYTE_LIMIT = 128 * ORDER_COUNT


def make_wide_orders(spark, first=0, count=ORDER_COUNT, day=1, **overrides):
    """Materialize orders with `id` starting at `first`. Overrides are SQL expressions over `id`."""
    columns = {name: F.lit(value) for name, value in order().items()}
    columns |= dict.fromkeys(["updated_at", "loaded_at"], timestamp_literal(at(day)))
    defaults = {
        "order_id": "string(id)",
        "ship_mode": "sha2(string(id), 512) || sha2('-' || id, 512)",
    }
    columns |= {name: F.expr(sql) for name, sql in (defaults | overrides).items()}
    return materialize(
        spark.range(first, first + count, 1, 2).withColumns(columns).drop("id")
    )


def store_star(warehouse, raw, large_dimensions=()):
    """Write the star schema for `raw`, padding `large_dimensions` with unreferenced rows."""
    spark = warehouse.spark
    for table, df in InitialBuildStar(raw, raw_employees(spark, employee())).items():
        if table in large_dimensions:
            padding = spark.range(ORDER_COUNT).select(
                F.expr("md5(string(id))").alias(df.columns[0])
            )
            df = df.unionByName(padding, allowMissingColumns=True)
        warehouse.replace(
            table, df.coalesce(1), order_year() if table == FACT_TABLE else None
        )
