from starloom.operators.checks import Unique, not_null, with_failed_checks
from tests.large.support import SMALL_BYTE_LIMIT, ORDER_COUNT, make_wide_orders
from tests.support import rows


def test_validation_does_not_shuffle_rows_with_unique_values(
    spark, as_if_large, shuffled
):
    city_expr = (
        "CASE WHEN id IN (1, 2) THEN 'twice' WHEN id NOT IN (3, 4) THEN string(id) END"
    )
    raw = make_wide_orders(spark, order_id="string(greatest(id, 1))", city=city_expr)
    checked = with_failed_checks(
        raw, [Unique("order_id"), Unique("city"), not_null("city")]
    )
    assert shuffled(checked.toArrow) < SMALL_BYTE_LIMIT
    assert rows(checked.groupBy("failed_checks").count()) == [
        ("", ORDER_COUNT - 5),
        ("not_null:city", 2),
        ("unique:city", 1),
        ("unique:city,unique:order_id", 1),
        ("unique:order_id", 1),
    ]
