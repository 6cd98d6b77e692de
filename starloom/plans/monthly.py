"""Monthly dashboard totals, maintained incrementally from changes to the fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import month_from_key, year_from_key
from starloom.functions.measures import MONEY_TOTAL_TYPE, money_total, total
from starloom.functions.times import timestamp_literal
from starloom.operators.sets import union_all

SCHEMA = {
    "order_year": "int",
    "order_month": "int",
    "order_count": "bigint",
    "total_quantity": "bigint",
    "total_sales": MONEY_TOTAL_TYPE,
    "changed_at": "timestamp_ntz",
}

_MONTH_KEY = ["order_year", "order_month"]
_MEASURES = ["order_count", "total_quantity", "total_sales"]


def get_monthly_contributions(fact: DataFrame) -> DataFrame:
    """Return each fact row's contribution to the monthly measures, skipping null order dates."""
    return fact.filter(F.isnotnull("order_date_id")).select(
        year_from_key("order_date_id").alias("order_year"),
        month_from_key("order_date_id").alias("order_month"),
        F.lit(1).alias("order_count"),
        F.col("quantity").alias("total_quantity"),
        F.col("sales").alias("total_sales"),
    )


def apply_deltas(
    totals: DataFrame, added: DataFrame, removed: DataFrame, run_at: datetime
) -> DataFrame:
    """Apply added and removed contributions to the monthly totals.

    Months with a net change get `changed_at` set to `run_at`. Months with no orders are dropped.
    """
    deltas = [
        added.select(*_MONTH_KEY, *_MEASURES),
        removed.select(
            *_MONTH_KEY, *[F.negative(measure).alias(measure) for measure in _MEASURES]
        ),
    ]
    net_changes = [
        f"sum({measure}) FILTER (WHERE changed_at IS NULL)" for measure in _MEASURES
    ]
    has_changed = F.expr(
        " OR ".join(f"{net_change} != 0" for net_change in net_changes)
    )
    return (
        union_all([totals, *deltas])
        .groupBy(*_MONTH_KEY)
        .agg(
            total("order_count").alias("order_count"),
            total("total_quantity").alias("total_quantity"),
            money_total("total_sales").alias("total_sales"),
            F.when(has_changed, timestamp_literal(run_at))
            .otherwise(F.max("changed_at"))
            .alias("changed_at"),
        )
        .filter(F.col("order_count") > 0)
    )
