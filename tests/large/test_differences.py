from starloom.operators.sets import diff_tables
from tests.large.support import SMALL_BYTE_LIMIT, make_wide_orders
from tests.support import make_df, rows


def test_diff_does_not_shuffle_unchanged_rows(spark, as_if_large, shuffled):
    common = make_wide_orders(spark)["order_id", "ship_mode"]
    schema = "a string, b string"
    old = common.union(make_df(spark, schema, ("x", None), ("y", "y")))
    new = common.union(make_df(spark, schema, (None, "x"), *[("y", "y")] * 3))
    changes = diff_tables(old, new)
    assert shuffled(changes.collect) < SMALL_BYTE_LIMIT
    expected = [
        ("x", None, "removed", 1),
        ("y", "y", "added", 2),
        (None, "x", "added", 1),
    ]
    assert rows(changes) == expected
