"""Reconcile states of the order fact table and report rows missed by incremental loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import money_total, total
from starloom.functions.times import first_timestamp_at_or_after
from starloom.operators.dedupe import keep_latest_timestamp
from starloom.operators.screens import KeyBloomFilter, should_prefilter, key_hash
from starloom.operators.sets import (
    count_rows_by_side,
    row_hash_columns,
    union_with_label,
    union_all,
)
from starloom.operators.validity import (
    snapshots_as_of,
    is_valid_at,
    latest_records_as_of,
)
from starloom.plans.facts import ORDER_DEDUPE_COLUMNS, ORDER_YEAR, fact_key, order_year
from starloom.plans.feeds import SOURCE_VALIDITY_COLUMNS, Feeds
from starloom.schema import create_local_df


def compare_facts_by_year(production: DataFrame, candidate: DataFrame) -> DataFrame:
    """Compare two fact tables by order year: shared rows, rows unique to each, and sales delta."""
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    compare_columns = [order_year(), "sales", *row_hash_columns(production.columns)]
    return (
        count_rows_by_side(
            production.select(*compare_columns), candidate.select(*compare_columns)
        )
        .groupBy(ORDER_YEAR)
        .agg(
            F.count_if((old_count > 0) & (new_count > 0)).alias("same_rows"),
            F.count_if(new_count == 0).alias("only_production"),
            F.count_if(old_count == 0).alias("only_candidate"),
            money_total((new_count - old_count) * F.col("sales")).alias("sales_change"),
        )
    )


def compute_customer_totals(
    states: Mapping[str, DataFrame], customers: DataFrame
) -> DataFrame:
    """Compute `rows_<state>` and `sales_<state>` per fact table state for each given customer."""
    facts = union_with_label(
        "state",
        {name: df.select("customer_id", "sales") for name, df in states.items()},
    )
    if should_prefilter(facts):
        bloom_filter = KeyBloomFilter.of_hashes(
            customers.select(key_hash(["customer_id"]))
        )
        facts = bloom_filter.suspects(facts, ["customer_id"])
    state_conditions = {name: F.col("state") == name for name in states}
    row_counts = [
        F.count_if(condition).alias(f"rows_{name}")
        for name, condition in state_conditions.items()
    ]
    sales_totals = [
        money_total(F.when(condition, F.col("sales"))).alias(f"sales_{name}")
        for name, condition in state_conditions.items()
    ]
    return (
        union_all([facts, customers.select("customer_id")])
        .groupBy("customer_id")
        .agg(
            *row_counts,
            *sales_totals,
            F.bool_or(F.col("state").isNull()).alias("is_listed"),
        )
        .filter("is_listed")
        .drop("is_listed")
    )


def build_high_water_report(feeds: Feeds, run_times: Sequence[datetime]) -> DataFrame:
    """Report the rows included and missed by the high-water mark in each incremental run.

    This does not require running the loads. The mark is the latest `updated_at` seen by any earlier
    run and never decreases, so a key is either inserted by the first run that sees it or never.
    """
    marks = _high_water_marks(feeds, run_times)
    candidates = (
        snapshots_as_of(_candidate_intervals(feeds, run_times), run_times, "run_at")
        .join(marks, "run_at")
        .join(marks.toDF("first_seen", "first_mark"), "first_seen")
        .selectExpr(
            "*",
            "(mark IS NULL OR updated_at >= mark) IS TRUE AS in_batch",
            "(first_seen < run_at AND (first_mark IS NULL OR updated_at >= first_mark))"
            " IS TRUE AS held",
        )
    )

    def count_rows_where(condition: str) -> Column:
        return total(F.expr(f"if({condition}, fact_rows, 0)"))

    return (
        union_all([candidates, marks])
        .groupBy("run_at", "mark")
        .agg(
            count_rows_where("in_batch").alias("batch_rows"),
            count_rows_where("updated_at = mark").alias("boundary_rows"),
            count_rows_where("in_batch AND held").alias("matched_rows"),
            count_rows_where("in_batch AND NOT held").alias("inserted_rows"),
            count_rows_where("NOT (in_batch OR held)").alias("missed_rows"),
            money_total(F.expr("if(in_batch OR held, NULL, sales)")).alias(
                "missed_sales"
            ),
        )
    )


def _candidate_intervals(feeds: Feeds, run_times: Sequence[datetime]) -> DataFrame:
    """Return candidate row counts and sales per fact key and validity interval.

    A record is valid from its first run until later duplicates arrive or its order is deleted.
    `first_seen` is the first run in which the key is a candidate.
    """
    valid_from = first_timestamp_at_or_after("loaded_at", run_times).alias("valid_from")
    orders = feeds.staged_orders.select(
        *ORDER_DEDUPE_COLUMNS, "updated_at", valid_from, "deleted_at"
    )
    arrival_window = Window.partitionBy(*ORDER_DEDUPE_COLUMNS).orderBy("valid_from")
    return (
        keep_latest_timestamp(orders.filter(F.isnotnull("valid_from")), "updated_at")
        .withColumn("updated_at", F.max("updated_at").over(arrival_window))
        .withColumn(
            "valid_to", F.least(F.lead("valid_from").over(arrival_window), "deleted_at")
        )
        .filter(is_valid_at(F.col("valid_from")))
        .groupBy(fact_key(), "updated_at", "valid_from", "valid_to")
        .agg(F.count("*").alias("fact_rows"), F.sum("sales").alias("sales"))
        .withColumn(
            "first_seen",
            F.min("valid_from").over(Window.partitionBy("fct_primary_key")),
        )
    )


def _high_water_marks(feeds: Feeds, run_times: Sequence[datetime]) -> DataFrame:
    """Return the starting high-water `mark` for each `run_at`."""
    timestamps = feeds.staged_orders.select(
        "updated_at", *SOURCE_VALIDITY_COLUMNS
    ).dropna(subset="updated_at")
    latest_per_run = latest_records_as_of(
        timestamps, [], "updated_at", run_times, "run_at", SOURCE_VALIDITY_COLUMNS
    ).collect()
    marks = [
        (
            run_at,
            max(
                (row.updated_at for row in latest_per_run if row.run_at < run_at),
                default=None,
            ),
        )
        for run_at in run_times
    ]
    return create_local_df(
        timestamps.sparkSession,
        marks,
        dict.fromkeys(["run_at", "mark"], "timestamp_ntz"),
    )
