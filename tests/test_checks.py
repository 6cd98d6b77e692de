from datetime import timedelta
from decimal import Decimal

import pytest

from starloom.jobs.publish import (
    publish_if_audit_passed,
    write_with_contract,
    write_candidate,
)
from starloom.jobs.quarantine import publish_valid_facts
from starloom.operators import checks
from starloom.operators.contracts import ContractError
from starloom.operators.star import DimensionRole
from starloom.plans import quality
from starloom.plans.facts import fact_orders
from starloom.plans.staging import stg_orders
from starloom.plans.star import FACT_TABLE
from tests.support import at, column, make_df, order, raw_orders, rows


def test_each_check_detects_violations_and_only_not_null_flags_nulls(spark):
    df = make_df(
        spark,
        "code string, amount decimal(5,2)",
        *[
            ("a", Decimal("-1")),
            ("a", Decimal("0")),
            ("A", Decimal("0.01")),
            ("", None),
        ],
        *[(None, None), (None, None)],
    )
    parent_df = make_df(spark, "id string", ("a",), ("A",), (None,))
    quality_checks = [
        checks.not_null("amount"),
        checks.positive_value("amount"),
        checks.RowCheck("isn't huge", "amount", "amount > 100"),
        checks.Unique("code"),
        checks.AcceptedValues("code", ["A"]),
        checks.Relationship(
            DimensionRole("parent", "code", "parents", "id"), parent_df
        ),
    ]
    assert rows(checks.audit(df, quality_checks)) == [
        ("accepted_values", "code", 2, False),
        ("isn't huge", "amount", 0, True),
        ("not_null", "amount", 3, False),
        ("positive_value", "amount", 2, False),
        ("relationships", "code", 1, False),
        ("unique", "code", 1, False),
    ]
    assert [check.violations(df).count() for check in quality_checks] == [
        3,
        2,
        0,
        1,
        2,
        1,
    ]


def test_candidate_replaces_table_only_if_audit_passes(spark, warehouse):
    def try_publish(*ids):
        df = make_df(spark, "id bigint", *zip(ids))
        contract = {"id": "bigint"}
        candidate = write_candidate(
            warehouse, "ids", df, contract, [checks.Unique("id")]
        )
        return publish_if_audit_passed(warehouse, candidate)

    assert try_publish(1, 2)
    assert not try_publish(3, 3)
    assert column(warehouse.read("ids"), "id") == [1, 2]
    assert column(warehouse.read("ids_refused"), "id") == [3, 3]


def test_contract_ignores_column_case_and_order_but_enforces_types(spark, warehouse):
    df = make_df(spark, "NAME string, Id bigint", ("a", 1))
    stored_df = write_with_contract(
        warehouse, "kept", df, {"id": "bigint", "name": "string"}
    )
    assert [row.asDict() for row in stored_df.collect()] == [{"id": 1, "name": "a"}]
    with pytest.raises(ContractError, match="id is mistyped"):
        write_with_contract(warehouse, "refused", df, {"id": "int", "name": "string"})
    assert "refused" not in warehouse


def test_publishes_valid_facts_and_quarantines_invalid_with_reasons(spark, warehouse):
    raw_df = raw_orders(
        spark, order("A"), order("B"), order("B", sales="0"), order(None)
    )
    quarantined_df = publish_valid_facts(warehouse, fact_orders(stg_orders(raw_df)))
    assert column(quarantined_df, "failed_checks") == [
        "not_null:order_id",
        "positive_value:sales,unique:fct_primary_key,unique:order_id",
        "unique:fct_primary_key,unique:order_id",
    ]
    published_df = warehouse.read(FACT_TABLE)
    assert column(published_df, "order_id") == ["A"]
    assert published_df.columns == quarantined_df.columns[:-1]


def test_order_freshness_warns_just_after_24_hours(spark):
    raw_df = raw_orders(spark, order(updated_at=at(3), loaded_at=at(2)))
    epsilon = timedelta(microseconds=1)
    report_df = quality.check_order_freshness(
        raw_df, [at(1), at(3) - epsilon, at(4), at(4) + epsilon]
    )
    assert [row[2:] for row in rows(report_df)] == [
        (None, "warn"),
        (-1, "pass"),
        (86400, "pass"),
        (86400, "warn"),
    ]
