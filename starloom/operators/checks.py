"""Declarative data quality checks.

Every check can list its `violations`; a table passes when there are none. Nulls fail only
`not_null`. `audit` counts the violations of many checks in one scan, using two SQL expressions from
each: `suspect` is a row's potentially violating value, if any, and `failures` is the number of
failures in a group of `row_count` rows with that value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.predicates import any_of, matching_labels
from starloom.operators.joins import lookup
from starloom.operators.screens import KeyBloomFilter, should_prefilter
from starloom.operators.sets import union_all
from starloom.operators.star import FACT_ALIAS, DimensionRole, find_orphan_keys
from starloom.schema import quoted, create_local_df, text_sql

_LABEL_SCHEMA = dict.fromkeys(["model", "check_name", "column_name"], "string")


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. `broken_when` is any SQL predicate that is true for invalid rows."""

    name: str
    column: str
    broken_when: str
    failures: ClassVar[str] = "row_count"

    @property
    def suspect(self) -> str:
        return f"if({self.broken_when}, '', NULL)"

    def is_broken(self) -> Column:
        return F.expr(self.broken_when)

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_broken())


@dataclass(frozen=True)
class Unique:
    """Values must be unique. Violations are the duplicate values, with their `row_count`.

    Set `screened` for long values in a table that is cheap to rescan: an audit then shuffles the
    hashes, and only shuffles the full values whose hash is duplicated.
    """

    column: str
    screened: bool = False
    name: ClassVar[str] = "unique"
    failures: ClassVar[str] = "int(row_count > 1)"

    @property
    def suspect(self) -> str:
        return quoted(self.column)

    def violations(self, df: DataFrame) -> DataFrame:
        return _value_counts(df, self.column).filter(F.col("row_count") > 1)


@dataclass(frozen=True)
class AcceptedValues:
    """Values must be in `values`. Violations are all other values, with their `row_count`."""

    column: str
    values: Sequence[str]
    name: ClassVar[str] = "accepted_values"
    failures: ClassVar[str] = "1"

    @property
    def suspect(self) -> str:
        column = quoted(self.column)
        return (
            f"if({column} IN ({', '.join(map(text_sql, self.values))}), NULL, {column})"
        )

    def violations(self, df: DataFrame) -> DataFrame:
        return _value_counts(
            df.filter(~F.col(self.column).isin(*self.values)), self.column
        )


@dataclass(frozen=True)
class Relationship:
    """A foreign key must exist in `parent`. Violations are the orphan keys."""

    role: DimensionRole
    parent: DataFrame
    name: ClassVar[str] = "relationships"
    failures: ClassVar[str] = "1"

    @property
    def suspect(self) -> str:
        return quoted(self.column)

    @property
    def column(self) -> str:
        return self.role.fact_column

    def violations(self, df: DataFrame) -> DataFrame:
        return find_orphan_keys(df, [self.role], {self.role.table: self.parent})


Check = RowCheck | Unique | AcceptedValues | Relationship


def not_null(column: str) -> RowCheck:
    """Require a non-null value in every row. Empty strings pass."""
    return RowCheck("not_null", column, f"{quoted(column)} IS NULL")


def positive_value(column: str) -> RowCheck:
    """Require every value to be greater than zero."""
    return RowCheck("positive_value", column, f"{quoted(column)} <= 0")


def audit(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row for every check: `check_name`, `column_name`, `failures` and `passed`."""
    return audit_models({"": df}, {"": checks}).drop("model")


def audit_models(
    models: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Run an `audit` of every `model` that has checks, with one scan each and a shared shuffle.

    For large models, the column of a `screened` check is scanned separately.
    """
    indexed_checks = list(
        enumerate((model, check) for model in checks for check in checks[model])
    )
    candidates = union_all(
        _find_candidate_violations(
            models[name],
            {n: check for n, (model, check) in indexed_checks if model == name},
        )
        for name in checks
    )
    relationships = [
        (n, check)
        for n, (_, check) in indexed_checks
        if isinstance(check, Relationship)
    ]

    def select_parent_keys(needs_cast: bool, alias: str) -> list[DataFrame]:
        return [
            check.parent.selectExpr(
                f"{n} AS check_no", f"string({check.role.key}) AS {alias}"
            )
            for n, check in relationships
            if _needs_key_cast(check) == needs_cast
        ]

    # Foreign keys that need no cast are matched to their parents in the groupBy, without a join.
    parents = [
        keys.withColumn("is_parent", F.lit(True))
        for keys in select_parent_keys(False, "suspect")
    ]
    combined = union_all([candidates.withColumn("is_parent", F.lit(False)), *parents])
    counts = combined.groupBy(*candidates.columns).agg(
        F.count("*").alias("row_count"), F.bool_or("is_parent").alias("has_parent")
    )
    check_ids_by_expr = defaultdict(list)
    for n, (_, check) in indexed_checks:
        check_ids_by_expr[check.failures].append(str(n))
    cases = [
        f"WHEN check_no IN ({', '.join(ids)}) THEN {sql}"
        for sql, ids in check_ids_by_expr.items()
    ]
    violations = counts.withColumn(
        "failures", F.expr(f"bigint(CASE {' '.join(cases)} END)")
    )
    violations = violations.filter("failures > 0 AND NOT has_parent")
    if parents := select_parent_keys(True, "parent_key"):
        # Rows from other checks match no parent. Key them by their own values to avoid join skew.
        keyed = violations.withColumn(
            "parent_key", F.expr("nvl(parent_key, chr(0) || suspect)")
        )
        violations = keyed.join(
            union_all(parents), ["check_no", "parent_key"], "left_anti"
        )

    rows = [
        (n, model, check.name, check.column, 0) for n, (model, check) in indexed_checks
    ]
    schema = {"check_no": "int", **_LABEL_SCHEMA, "failures": "bigint"}
    checks_df = create_local_df(violations.sparkSession, rows, schema)
    aggregates = [
        *(F.max(name).alias(name) for name in _LABEL_SCHEMA),
        F.sum("failures").alias("failures"),
    ]
    totals = violations.groupBy("check_no").agg(F.sum("failures").alias("failures"))
    results = (
        union_all([checks_df, totals]).coalesce(1).groupBy("check_no").agg(*aggregates)
    )
    return results.selectExpr(*_LABEL_SCHEMA, "failures", "failures = 0 AS passed")


def find_rule_violations(df: DataFrame, rules: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per rule it violates, with `rule_name` as the first column."""
    names = F.array_compact(
        F.array(*[F.when(rule.is_broken(), rule.name) for rule in rules])
    )
    invalid_df = df.filter(any_of(rule.is_broken() for rule in rules))
    return invalid_df.select(F.explode(names).alias("rule_name"), "*")


def with_failed_checks(df: DataFrame, checks: Sequence[RowCheck | Unique]) -> DataFrame:
    """Add `failed_checks`: each row's sorted `check:column` labels, or an empty string if valid.

    Duplicates are counted and joined back, since a window would send all rows of a skewed key to
    one task. For large tables, only the potential duplicates are joined.
    """
    keys = [[check.column] for check in checks if isinstance(check, Unique)]
    if not keys or not should_prefilter(df):
        return _with_failed_checks(df, checks)
    candidates, unique_df = [], df
    for key in keys:
        bloom_filter = KeyBloomFilter.of_repeats([df], key)
        candidates.append(bloom_filter.suspects(unique_df, key))
        unique_df = bloom_filter.cleared(unique_df, key)
    row_checks = [check for check in checks if not isinstance(check, Unique)]
    return _with_failed_checks(union_all(candidates), checks).union(
        _with_failed_checks(unique_df, row_checks)
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Return duplicate non-null keys with their `row_count` and `variants` of `compare_columns`."""
    variants = df.dropna(subset=list(key)).groupBy(*key, *compare_columns).count()
    counts = variants.groupBy(*key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variants")
    )
    return counts.filter(F.col("row_count") > 1)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.expr("count(*) AS row_count"))
    )


def _with_failed_checks(
    df: DataFrame, checks: Sequence[RowCheck | Unique]
) -> DataFrame:
    joined, conditions = df, {}
    for check in checks:
        label = f"{check.name}:{check.column}"
        if isinstance(check, RowCheck):
            conditions[label] = check.is_broken()
        else:
            count_col = f"_copies_of_{check.column}"
            duplicates = check.violations(df).withColumnRenamed("row_count", count_col)
            joined = lookup(joined, duplicates, [check.column])
            conditions[label] = F.col(count_col).isNotNull()
    labels = matching_labels({label: conditions[label] for label in sorted(conditions)})
    return joined.select(*df.columns, labels.alias("failed_checks"))


def _needs_key_cast(check: Check) -> bool:
    return isinstance(check, Relationship) and check.role.read_as is not str


def _find_candidate_violations(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Return `check_no`, the `suspect` value as a string, and `parent_key` if it needs a cast."""
    unique_checks = {
        n: c for n, c in checks.items() if isinstance(c, Unique) and c.screened
    }
    if not unique_checks or not should_prefilter(df):
        return _unpivot_check_values(df, checks)
    other_checks = {n: check for n, check in checks.items() if n not in unique_checks}
    parts = [_unpivot_check_values(df, other_checks)] if other_checks else []
    for n, check in unique_checks.items():
        key = [check.column]
        parts.append(
            _unpivot_check_values(
                KeyBloomFilter.of_repeats([df], key).suspects(df, key), {n: check}
            )
        )
    return union_all(parts)


def _unpivot_check_values(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    def format_stack_row(check_no: int, check: Check) -> str:
        parent_key = check.role.fact_key if _needs_key_cast(check) else "NULL"
        return f"{check_no}, string({check.suspect}), string({parent_key})"

    stack_rows = ", ".join(format_stack_row(*item) for item in checks.items())
    stack_expr = (
        f"stack({len(checks)}, {stack_rows}) AS (check_no, suspect, parent_key)"
    )
    return df.alias(FACT_ALIAS).selectExpr(stack_expr).filter("suspect IS NOT NULL")
