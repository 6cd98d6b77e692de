"""Type 2 slowly changing dimensions.

A snapshot holds one row per version of a key: the extract's values when the version was opened,
`valid_from`, and `valid_to`, which is null while the version is open. Each run compares a source
extract, with one row per key, to the open versions:

    opened     the key has no open version, because it is new or was reinserted after a delete
    changed    the strategy detects a change: the open version is closed and a new one is opened
    unchanged  the stored version is kept as is, even if untracked columns differ
    closed     the key was deleted from the source (only with `hard_deletes`)

Effective times are monotonic per key: an event never takes effect before the previous one. Versions
therefore never overlap, even if source timestamps are out of order.

A strategy generates SQL expressions over structs of row values, which determine whether `new` is a
change from `old` and when a row takes effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.times import timestamp_array, timestamp_literal, time_sql
from starloom.operators.sets import union_all
from starloom.operators.validity import VALIDITY_COLUMNS
from starloom.schema import to_sql_list, quoted


@dataclass(frozen=True)
class CheckStrategy:
    """Detects changes by comparing `columns`. Changes take effect at the run timestamp."""

    columns: Sequence[str]

    def prepare(self, extract: DataFrame, run_at: Column) -> DataFrame:
        return extract

    def changed(self, old: str, new: str) -> str:
        names = map(quoted, self.columns)
        return " OR ".join(
            f"{old}.{name} IS DISTINCT FROM {new}.{name}" for name in names
        )

    def effective_at(self, row: str, run_at: str) -> str:
        return run_at


@dataclass(frozen=True)
class TimestampStrategy:
    """Detects changes by a later timestamp in `column`, which is also the effective time.

    Null timestamps default to the run timestamp.
    """

    column: str

    def prepare(self, extract: DataFrame, run_at: Column) -> DataFrame:
        return extract.withColumn(self.column, F.coalesce(self.column, run_at))

    def changed(self, old: str, new: str) -> str:
        return f"{new}.{quoted(self.column)} > {old}.{quoted(self.column)}"

    def effective_at(self, row: str, run_at: str) -> str:
        return f"{row}.{quoted(self.column)}"


@dataclass(frozen=True)
class Scd2Config:
    """Change tracking configuration for a dimension.

    `hard_deletes` requires full extracts, since any key missing from an extract is closed.
    """

    key: Sequence[str]
    strategy: CheckStrategy | TimestampStrategy
    hard_deletes: bool = True


def classify_changes(
    open_versions: DataFrame,
    closed_versions: DataFrame,
    extract: DataFrame,
    config: Scd2Config,
    run_at: datetime,
) -> DataFrame:
    """Return one row per key with its `old` and `new` values, `change` type and `effective_at`.

    Stored versions and the extract are combined in a single aggregation, which also counts the
    extract's rows per key. A null or duplicate key fails the job.
    """
    key = list(map(quoted, config.key))
    strategy = config.strategy
    run_at_sql = time_sql(run_at)
    values_sql = f"struct({to_sql_list(name for name in extract.columns if name not in config.key)})"
    input_dfs = [
        open_versions.selectExpr(*key, f"{values_sql} AS old", "valid_from"),
        closed_versions.selectExpr(*key, "valid_to"),
        strategy.prepare(extract, timestamp_literal(run_at)).selectExpr(
            *key, f"{values_sql} AS new"
        ),
    ]
    agg_exprs = [
        "first(old) IGNORE NULLS AS old",
        "first(new) IGNORE NULLS AS new",
        "max(valid_from) AS opened_at",
        "max(valid_to) AS last_closed_at",
        "count(new) AS extract_rows",
        "count(old) + count(valid_to) AS stored_versions",
    ]
    change_sql = f"""CASE
        WHEN extract_rows > 1 OR {" OR ".join(f"{name} IS NULL" for name in key)} THEN raise_error(
            'Null or repeated key in the extract: ' || string(struct({", ".join(key)})))
        WHEN new IS NULL THEN if(old IS NOT NULL AND {config.hard_deletes}, 'closed', NULL)
        WHEN old IS NULL THEN 'opened'
        WHEN {strategy.changed("old", "new")} THEN 'changed'
        ELSE 'unchanged'
    END"""
    event_time_sql = (
        f"if(new IS NULL, {run_at_sql}, {strategy.effective_at('new', run_at_sql)})"
    )
    combined_df = union_all(input_dfs).groupBy(*key).agg(*map(F.expr, agg_exprs))
    return combined_df.selectExpr(
        "*",
        f"{change_sql} AS change",
        f"greatest({event_time_sql}, opened_at, last_closed_at) AS effective_at",
    )


def apply_changes(changes: DataFrame, config: Scd2Config) -> DataFrame:
    """Return the versions that are open after the run, plus those closed by it."""
    versions = changes.selectExpr(
        *map(quoted, config.key),
        """inline(array(
            struct(old AS held, opened_at AS valid_from,
                if(change IN ('changed', 'closed'), effective_at, NULL) AS valid_to),
            struct(if(change IN ('opened', 'changed'), new, NULL) AS held,
                effective_at AS valid_from, NULL AS valid_to)
        ))""",
    )
    return versions.filter("held IS NOT NULL").select(
        *config.key, "held.*", *VALIDITY_COLUMNS
    )


def rebuild_snapshot(
    extracts: DataFrame, config: Scd2Config, run_times: Sequence[datetime]
) -> DataFrame:
    """Rebuild the snapshot in a single shuffle, as if each run's extract were merged in order.

    `extracts` holds the extracts for all `run_times`, identified by `run_at`. Each key has at most
    one row per run, so window partitions stay small.
    """
    key, strategy = config.key, config.strategy
    key_window = Window.partitionBy(*key).orderBy("run_at")
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    current_and_following = key_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )

    # A key is deleted at the next run if it is missing from that run's extract.
    schedule = timestamp_array(sorted(run_times))
    next_run = F.get(schedule, F.array_position(schedule, F.col("run_at")).cast("int"))
    is_deleted = F.lit(config.hard_deletes) & ~F.lead("run_at").over(
        key_window
    ).eqNullSafe(next_run)
    records_df = strategy.prepare(extracts, F.col("run_at")).select(
        *key,
        "run_at",
        F.struct(*extracts.drop(*key, "run_at").columns).alias("new"),
        F.when(is_deleted, next_run).alias("gone_at"),
    )

    # Among the records since the key was last reinserted, the one with the latest effective time
    # has the open version's tracked values.
    effective_at = F.expr(strategy.effective_at("new", "run_at"))
    annotated_df = records_df.withColumn(
        "last_gone_at", F.max("gone_at").over(preceding)
    ).withColumns(
        {
            "arrives": F.lag(F.isnotnull("gone_at"), default=True).over(key_window),
            "old": F.max_by("new", F.struct("last_gone_at", effective_at)).over(
                preceding
            ),
            "valid_from": F.greatest(
                F.max(effective_at).over(key_window), "last_gone_at"
            ),
        }
    )

    # A version ends when the key is deleted or the next version opens, whichever comes first.
    replaced_at = F.lead(F.expr("if(opens, valid_from, NULL)")).over(key_window)
    closed_at = F.greatest("gone_at", "valid_from")
    ends_at = F.when(F.isnull("gone_at"), replaced_at).otherwise(closed_at)
    return (
        annotated_df.withColumn(
            "opens", F.expr(f"arrives OR {strategy.changed('old', 'new')}")
        )
        .withColumn("ends_at", ends_at)
        .withColumn("valid_to", F.min("ends_at").over(current_and_following))
        .filter("opens")
        .select(*key, "new.*", *VALIDITY_COLUMNS)
    )
