"""Tests for the fact jobs on a large feed. All orders, including corrupt ones, are synthetic."""

import pytest
from pyspark.sql import functions as F

from starloom.folders import Folder
from starloom.plans.feeds import Feeds
from starloom.scratch import materialize, materialized
from tests.support import at, make_df, order, raw_employees, raw_orders, rows

EDGE_CASE_ORDERS = [
    *[order("twice")] * 2,
    *[order(None)] * 2,
    order(""),
    order("tied", row_id="10", sales_agent_id="1"),
    order("tied", row_id="9", sales_agent_id="2"),
    order("amended"),
    order("amended", sales="11"),
    order("ancient", order_date="1582-10-10"),
    order("undated", order_date=None, sales_agent_id=None),
    order("unstamped", updated_at=None),
    order("unreadable", sales="?", updated_at=at(9)),
    order("never seen", updated_at=at(9)),
    order("withdrawn"),
    order("at the mark", updated_at=at(2)),
    order("at the mark", updated_at=at(2), loaded_at=at(4), sales_agent_id="8"),
    order("late", loaded_at=at(4)),
    order("new", updated_at=at(3), loaded_at=at(4)),
]
EXPECTED_FACT_ROWS = [
    ("", 20180305, "7"),
    ("amended", 20180305, "7"),
    ("amended", 20180305, "7"),
    ("ancient", 15821010, "7"),
    ("at the mark", 20180305, "8"),
    ("new", 20180305, "7"),
    ("tied", 20180305, "1"),
    ("twice", 20180305, "7"),
    ("undated", None, None),
    ("unstamped", 20180305, "7"),
    ("withdrawn", 20180305, "7"),
    (None, 20180305, "7"),
]


@pytest.fixture
def feeds(spark, as_if_large):
    deletion_rows = [
        ("never seen", at(1)),
        ("withdrawn", at(3)),
        ("withdrawn", at(9)),
        (None, at(1)),
    ]
    deletions = make_df(
        spark, "order_id string, deleted_at timestamp_ntz", *deletion_rows
    )
    return Feeds(
        materialize(raw_orders(spark, *EDGE_CASE_ORDERS)),
        raw_employees(spark),
        deletions,
    )


@pytest.fixture
def passes(spark, as_if_large):
    """Return a function that runs a job on a single-order feed and counts scans of that feed."""
    scan_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def record_scan(_):
        scan_count.add(1)
        return True

    def count_scans(job):
        raw = materialize(raw_orders(spark, order())).filter(record_scan("order_id"))
        job(Feeds(raw, raw_employees(spark)))
        return scan_count.value

    return count_scans


def test_materialized_deletes_only_its_own_scratch_table_on_exit(spark):
    other = materialize(spark.range(1))
    with pytest.raises(InterruptedError), materialized(spark.range(2)) as stored:
        assert rows(stored) == [(0,), (1,)]
        folder = Folder(spark, stored.inputFiles()[0].rpartition("/")[0])
        assert folder.names()
        raise InterruptedError
    assert folder.names() == []
    assert rows(other) == [(0,)]
