"""Streaming jobs over raw order rows.

No job sets a watermark: duplicates can arrive at any time, and late orders must still be counted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import INTEGER
from starloom.functions.measures import money_total, total
from starloom.operators.dedupe import dedupe
from starloom.operators.joins import lookup
from starloom.operators.staging import is_rejected, rejected_rows
from starloom.plans.contracts import FACT_ORDERS
from starloom.plans.facts import ORDER_DEDUPE_COLUMNS, fact_columns, order_year
from starloom.plans.staging import ORDERS, stg_orders
from starloom.schema import Schema
from starloom.session import run_concurrently
from starloom.sources.changes import KeyedTable, prepare_append
from starloom.sources.warehouse import TableVersion, Warehouse
from starloom.streaming.job import StreamJob

DISTINCT_ORDERS = "distinct_orders"
LIVE_FACT = "live_fact"
LIVE_REJECTS = "live_fact_rejected"
DAILY_SALES = "daily_sales"
LOAD_QUALITY = "load_quality"

SCHEMAS = {
    DISTINCT_ORDERS: {
        "order_id": "string",
        "order_date": "date",
        "ship_date": "date",
        "ship_mode": "string",
        "sales": "decimal(20,2)",
        "quantity": "bigint",
        "cost_percent": "decimal(3,2)",
    },
    LIVE_FACT: FACT_ORDERS,
    DAILY_SALES: {
        "order_date": "date",
        "ship_mode": "string",
        "order_count": "bigint",
        "total_quantity": "bigint",
        "total_sales": "decimal(30,2)",
    },
    LOAD_QUALITY: {
        "loaded_at": "timestamp_ntz",
        "row_count": "bigint",
        "rejected_rows": "bigint",
        "null_order_ids": "bigint",
        "non_positive_rows": "bigint",
        "unknown_agent_rows": "bigint",
        "max_updated_at": "timestamp_ntz",
    },
}


def read_result(warehouse: Warehouse, table: str) -> DataFrame:
    """Read one of these jobs' output tables. The result is empty before the first batch."""
    if table == LIVE_FACT:
        return _live_fact_table(warehouse, FACT_ORDERS).read().select(*FACT_ORDERS)
    return warehouse.read(table, if_missing=SCHEMAS[table])


def pass_orders_once(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Deduplicate orders on `ORDER_DEDUPE_COLUMNS` and append new rows to `DISTINCT_ORDERS`."""

    def append_batch(batch: DataFrame) -> dict[str, TableVersion]:
        return {DISTINCT_ORDERS: prepare_append(warehouse, DISTINCT_ORDERS, batch)}

    return StreamJob(
        warehouse, DISTINCT_ORDERS, _stage_distinct_orders(raw), append_batch
    )


def keep_daily_sales(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Aggregate deduplicated orders into `DAILY_SALES` by order date and ship mode."""

    def update_totals(orders: DataFrame) -> dict[str, TableVersion]:
        increments = orders.selectExpr(
            "order_date",
            "ship_mode",
            "1 AS order_count",
            "quantity AS total_quantity",
            "sales AS total_sales",
        )
        totals = (
            read_result(warehouse, DAILY_SALES)
            .unionByName(increments)
            .groupBy("order_date", "ship_mode")
            .agg(
                total("order_count").alias("order_count"),
                total("total_quantity").alias("total_quantity"),
                money_total("total_sales").alias("total_sales"),
            )
        )
        return {DAILY_SALES: warehouse.write(DAILY_SALES, totals)}

    dated_orders = _stage_distinct_orders(raw.filter(F.col("order_date").isNotNull()))
    return StreamJob(warehouse, DAILY_SALES, dated_orders, update_totals)


def keep_fact(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Upsert the latest staged row for each order into `LIVE_FACT`, regardless of arrival order.

    Each fact row also stores its staged row in `source`, because `updated_at` ties are broken by
    columns that the fact table only holds as hashes.
    """

    def upsert_latest(batch: DataFrame) -> Mapping[str, TableVersion]:
        staged = stg_orders(batch).filter(F.isnotnull("order_id"))
        source = F.struct("updated_at", *staged.drop("order_id", "updated_at").columns)
        columns = [*fact_columns(), source.alias("source")]
        fact = _live_fact_table(warehouse, dict(staged.select(*columns).dtypes))
        # Most orders are new and unique, so they can skip the deduplication shuffle.
        bloom_filter = fact.screen_for(batch).stored()
        latest = dedupe(
            bloom_filter.suspects(staged, fact.key), fact.key, ["updated_at"]
        )
        if LIVE_FACT in warehouse:
            existing = fact.read_suspects(bloom_filter)["order_id", "source"].toDF(
                "rival_id", "rival"
            )
            is_superseded = F.expr("order_id = rival_id") & (source <= F.col("rival"))
            latest = latest.join(existing, is_superseded, "left_anti")
        latest = latest.union(bloom_filter.cleared(staged, fact.key))
        return fact.prepare_upsert(latest.select(*columns)).tables

    def process_batch(batch: DataFrame) -> dict[str, TableVersion]:
        fact_versions, rejects_version = run_concurrently(
            warehouse.spark,
            partial(upsert_latest, batch),
            partial(
                prepare_append, warehouse, LIVE_REJECTS, rejected_rows(batch, ORDERS)
            ),
        )
        return {**fact_versions, LIVE_REJECTS: rejects_version}

    return StreamJob(warehouse, LIVE_FACT, raw, process_batch)


def keep_load_quality(
    warehouse: Warehouse, employees: DataFrame, raw: DataFrame
) -> StreamJob:
    """Maintain per-load counts of rejected rows and other data quality issues in `LOAD_QUALITY`.

    `employees` must have one row per known `emp_id`. Rows are pre-aggregated by agent before the
    lookup so that high-volume agents do not skew the join.
    """
    is_valid = F.col("kept")
    sales, quantity = (ORDERS.types[name].read(name) for name in ("sales", "quantity"))
    is_unknown_agent = F.col("sales_agent_id").isNotNull() & F.col("emp_id").isNull()
    count_columns = [
        name
        for name, data_type in SCHEMAS[LOAD_QUALITY].items()
        if data_type == "bigint"
    ]

    def update_metrics(batch: DataFrame) -> dict[str, TableVersion]:
        per_agent = batch.groupBy("loaded_at", "sales_agent_id").agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_valid).alias("rejected_rows"),
            F.count_if(is_valid & F.col("order_id").isNull()).alias("null_order_ids"),
            F.count_if(is_valid & ((sales <= 0) | (quantity <= 0))).alias(
                "non_positive_rows"
            ),
            F.count_if(is_valid).alias("kept_rows"),
            F.max("updated_at").alias("max_updated_at"),
        )
        join_condition = INTEGER.read("sales_agent_id") == F.col("emp_id")
        counts = (
            lookup(per_agent, employees.select("emp_id"), join_condition)
            .withColumn(
                "unknown_agent_rows", F.when(is_unknown_agent, F.col("kept_rows"))
            )
            .select(*SCHEMAS[LOAD_QUALITY])
            .unionByName(read_result(warehouse, LOAD_QUALITY))
            .groupBy("loaded_at")
            .agg(
                *[total(name).alias(name) for name in count_columns],
                F.max("max_updated_at").alias("max_updated_at"),
            )
        )
        return {LOAD_QUALITY: warehouse.write(LOAD_QUALITY, counts)}

    input_columns = [
        "loaded_at",
        "updated_at",
        "order_id",
        "sales_agent_id",
        "sales",
        "quantity",
    ]
    flagged = raw.select(*input_columns, (~is_rejected(ORDERS)).alias("kept"))
    return StreamJob(warehouse, LOAD_QUALITY, flagged, update_metrics)


def _live_fact_table(warehouse: Warehouse, schema: Schema) -> KeyedTable:
    return KeyedTable(warehouse, LIVE_FACT, ["order_id"], schema, order_year())


def _stage_distinct_orders(raw: DataFrame) -> DataFrame:
    return stg_orders(raw).select(*ORDER_DEDUPE_COLUMNS).dropDuplicates()
