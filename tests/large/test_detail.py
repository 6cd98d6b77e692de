from starloom.plans.reports import order_detail
from starloom.plans.star import EMPLOYEE, InitialBuildStar
from starloom.scratch import materialize_all
from tests.large.support import ORDER_COUNT, make_wide_orders
from tests.support import raw_employees


def test_agent_attributes_are_not_shuffled_in_other_joins(spark, as_if_large, shuffled):
    raw = make_wide_orders(spark, ship_mode="'Ground'", sales_agent_id="string(id)")
    agents = make_wide_orders(spark).selectExpr(
        "bigint(order_id) AS emp_id",
        "'' AS first_name",
        "'' AS last_name",
        "ship_mode job_title",
    )
    star = materialize_all(
        {**InitialBuildStar(raw, raw_employees(spark)), EMPLOYEE.table: agents}
    )
    detail = order_detail(star)
    # The agent side of the employee join already shuffles the wide column twice.
    assert shuffled(detail.toArrow) < 3 * 256 * ORDER_COUNT
    assert detail.count() == ORDER_COUNT
