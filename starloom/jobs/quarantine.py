"""Quarantine rejected rows so that no data is silently dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.checks import with_failed_checks
from starloom.operators.staging import rejected_rows
from starloom.plans.quality import FACT_CHECKS
from starloom.plans.staging import FEED_STAGING
from starloom.plans.star import FACT_TABLE
from starloom.sources.warehouse import Warehouse

FACT_QUARANTINE = "fact_quarantine"


def quarantine_rejects(warehouse: Warehouse, feed: str, raw_df: DataFrame) -> DataFrame:
    """Overwrite `rejected_<feed>` with all raw rows that staging cannot parse."""
    return warehouse.replace(
        f"rejected_{feed}", rejected_rows(raw_df, FEED_STAGING[feed])
    )


def publish_valid_facts(warehouse: Warehouse, fact_df: DataFrame) -> DataFrame:
    """Publish fact rows that pass every check, and quarantine the rest with their failed checks.

    Both tables come from a single write and are committed atomically. Returns the quarantined rows.
    """
    candidate = warehouse.write("fact_candidate", fact_df)
    checked_df = with_failed_checks(warehouse.scan(candidate), FACT_CHECKS)
    status = F.when(F.col("failed_checks") == "", "sound").otherwise("held")
    version = warehouse.write(FACT_TABLE, checked_df, partition_by=status)
    valid_version = version.partition("sound").without_column("failed_checks")
    warehouse.commit(
        {FACT_TABLE: valid_version, FACT_QUARANTINE: version.partition("held")}
    )
    return warehouse.read(FACT_QUARANTINE)
