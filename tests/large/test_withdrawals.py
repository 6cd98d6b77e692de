import pytest

from starloom.operators.screens import KeyBloomFilter, should_prefilter
from starloom.plans.feeds import Feeds
from tests.large.support import SMALL_BYTE_LIMIT, ORDER_COUNT, make_wide_orders
from tests.support import at, column, make_df, raw_employees


def test_bloom_filter_flags_all_duplicate_keys_without_losing_rows(spark):
    df = make_df(spark, "id string", ("a",), ("a",), ("b",), (None,), (None,), ("",))
    bloom_filter = KeyBloomFilter.of_repeats([df], ["id"])
    assert column(bloom_filter.suspects(df, ["id"]), "id") == ["a", "a", None, None]
    assert column(bloom_filter.cleared(df, ["id"]), "id") == ["", "b"]


@pytest.mark.parametrize(
    "limit, expected", [("-1", False), ("1k", True), ("10MB", False)]
)
def test_prefilters_only_tables_above_broadcast_threshold(
    spark, configure, limit, expected
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    assert should_prefilter(make_wide_orders(spark, count=10)) == expected


def test_orders_without_deletions_are_not_shuffled(spark, as_if_large, shuffled):
    deletion_rows = [
        ("1", at(2)),
        ("1", at(9)),
        ("2", at(9)),
        ("unknown", at(2)),
        (None, at(2)),
    ]
    deletions = make_df(
        spark, "order_id string, deleted_at timestamp_ntz", *deletion_rows
    )
    raw = make_wide_orders(spark, order_id="nullif(string(id), '0')")
    source = Feeds(raw, raw_employees(spark), deletions).orders_at(at(3))
    assert shuffled(source.toArrow) < SMALL_BYTE_LIMIT
    assert column(source, "order_id") == [
        *sorted(map(str, range(2, ORDER_COUNT))),
        None,
    ]
