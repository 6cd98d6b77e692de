"""Test a model change in isolation from production before merging it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.jobs.publish import Audit, write_candidate
from starloom.operators.staging import StagingSpec, stage
from starloom.plans.contracts import FACT_ORDERS
from starloom.plans.facts import fact_orders
from starloom.plans.quality import FACT_CHECKS
from starloom.plans.star import FACT_TABLE
from starloom.sources.warehouse import Warehouse


def build_trial_fact(
    raw_orders: DataFrame, staging_spec: StagingSpec
) -> tuple[DataFrame, Audit]:
    """Build and audit the fact table in a scratch warehouse, using an alternative staging spec.

    Use `plans.reconciliation.compare_facts_by_year` to compare the result with production.
    """
    scratch = Warehouse.scratch(raw_orders.sparkSession)
    fact_df = fact_orders(stage(raw_orders, staging_spec))
    candidate = write_candidate(scratch, FACT_TABLE, fact_df, FACT_ORDERS, FACT_CHECKS)
    return scratch.scan(candidate.version), candidate.audit
