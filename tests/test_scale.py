"""Test query plan properties that only matter at cluster scale by lowering Spark's thresholds."""

import re

import pytest
from pyspark.sql import functions as F

from starloom.functions.times import timestamp_literal
from starloom.operators.checks import Unique, audit, with_failed_checks
from starloom.operators.corrections import apply_corrections
from starloom.operators.joins import without_key_in
from starloom.operators.star import flag_missing, star_join
from starloom.operators.validity import join_as_of
from starloom.plans import quality, reports
from starloom.plans.facts import fact_orders
from starloom.plans.feeds import Feeds
from starloom.plans.star import ACCOUNT, FACT_TABLE, InitialBuildStar
from starloom.scratch import materialize, materialize_all
from tests.support import at, employee, make_df, order, raw_employees, raw_orders

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}

KEY = ["customer_id"]
SKEWED_JOINS = {
    "star_join": lambda df, lookup_df: star_join(
        df, [ACCOUNT], {ACCOUNT.table: lookup_df}
    ),
    "flag_missing": lambda df, lookup_df: flag_missing(
        df, [ACCOUNT], {ACCOUNT.table: lookup_df}
    ),
    "without_key_in": lambda df, lookup_df: without_key_in(df, lookup_df, KEY),
    "with_failed_checks": lambda df, _: with_failed_checks(df, [Unique("customer_id")]),
    "join_as_of": lambda df, lookup_df: join_as_of(
        df, lookup_df, KEY, F.col("updated_at"), ["valid_to"]
    ),
    "apply_corrections": lambda df, lookup_df: apply_corrections(
        df, lookup_df, KEY, {"id": "valid_to"}, ["valid_from"]
    ),
}


def make_bulk_orders(spark, **column_exprs):
    """Generate valid orders, overriding the given columns with SQL expressions over the row's `id`."""
    columns = {name: F.lit(value) for name, value in order().items()}
    columns |= dict.fromkeys(["updated_at", "loaded_at"], timestamp_literal(at(1)))
    columns |= {name: F.expr(sql) for name, sql in column_exprs.items()}
    return spark.range(15_000, numPartitions=8).withColumns(columns).drop("id")


@pytest.fixture(scope="module")
def stored_feeds(spark):
    return materialize(raw_orders(spark, order())), materialize(
        raw_employees(spark, employee())
    )


@pytest.mark.parametrize("join", SKEWED_JOINS.values(), ids=SKEWED_JOINS)
def test_skewed_join_key_is_split_across_tasks(spark, configure, plan_of, join):
    configure(LARGE_SCALE_SETTINGS)
    facts_df = spark.range(15_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id) AS customer_id",
        "id AS updated_at",
        "md5(string(id)) AS note",
    )
    lookup_df = facts_df.groupBy(*KEY).agg(
        F.min("id").alias("valid_from"), F.max("id").alias("valid_to")
    )
    joined_df = join(facts_df, lookup_df)
    joined_df.toArrow()
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


def test_deletion_lookup_uses_skew_join_for_heavily_duplicated_order(
    spark, configure, plan_of
):
    configure(LARGE_SCALE_SETTINGS)
    raw_df = make_bulk_orders(
        spark, order_id="if(id % 3 = 0, 'hot', string(id))", city="md5(string(id))"
    )
    deletions_df = make_df(
        spark, "order_id string, deleted_at timestamp_ntz", ("1", at(1))
    )
    facts_df = fact_orders(
        Feeds(raw_df, raw_employees(spark), deletions_df).orders_at(at(2))
    )
    assert facts_df.toArrow().num_rows == 10_000
    assert "SortMergeJoin(skew=true)" in plan_of(facts_df)


@pytest.mark.parametrize(
    "report", [reports.order_detail, reports.finance_summary, reports.dropouts]
)
def test_reports_avoid_forced_broadcasts_and_python_udfs(
    stored_feeds, configure, plan_of, report
):
    configure(LARGE_SCALE_SETTINGS)
    plan = plan_of(report(InitialBuildStar(*stored_feeds)))
    assert not re.search("Broadcast|CartesianProduct|Python", plan)


def test_detail_report_uses_skew_join_for_each_hot_dimension_key(
    spark, configure, plan_of
):
    skewed_exprs = dict.fromkeys(
        ["customer_id", "product_id", "city"], "if(id % 3 = 0, 'hot', string(id))"
    )
    raw_df = make_bulk_orders(spark, order_id="sha2(string(id), 256)", **skewed_exprs)
    star = materialize_all(InitialBuildStar(raw_df, raw_employees(spark, employee())))
    configure(LARGE_SCALE_SETTINGS)
    star[FACT_TABLE] = materialize(star[FACT_TABLE].repartition(8))
    detail_df = reports.order_detail(star)
    assert detail_df.toArrow().num_rows == 15_000
    skew_join_keys = re.findall(
        r"SortMergeJoin\(skew=true\) .*, \[([a-z_]+)#", plan_of(detail_df)
    )
    assert {"cust_surr_id", "prod_surr_id", "location_surr_id", "emp_id"} <= set(
        skew_join_keys
    )


def test_backfill_pushes_year_filter_down_to_scan(stored_feeds, plan_of):
    source_df = Feeds(*stored_feeds).around_year(2019).orders_at(at(9))
    assert "StringContains(order_date,2019)" in plan_of(source_df, "formatted")


def test_audit_scans_fact_table_once_for_all_checks(stored_feeds, plan_of):
    star = materialize_all(InitialBuildStar(*stored_feeds))
    plan = plan_of(
        audit(star[FACT_TABLE], quality.published_fact_checks(star)), "formatted"
    )
    fact_file, *_ = star[FACT_TABLE].inputFiles()
    assert plan.count(fact_file.split("/")[-3]) == 1
