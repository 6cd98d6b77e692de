from starloom.streaming import orders
from tests.large.support import SMALL_BYTE_LIMIT, ORDER_COUNT, make_wide_orders
from tests.support import at, raw_orders, rows


def test_streaming_upsert_does_not_shuffle_new_orders(
    spark, warehouse, as_if_large, shuffled
):
    job = orders.keep_fact(warehouse, raw_orders(spark))
    job.apply(make_wide_orders(spark, day=2), 0)
    batch = make_wide_orders(spark, ORDER_COUNT - 10, day=3).union(
        make_wide_orders(spark, count=5, day=1)
    )
    assert shuffled(lambda: job.apply(batch, 1)) < SMALL_BYTE_LIMIT
    counts = (
        orders.read_result(warehouse, orders.LIVE_FACT).groupBy("updated_at").count()
    )
    assert rows(counts) == [(at(2), ORDER_COUNT - 10), (at(3), ORDER_COUNT)]
