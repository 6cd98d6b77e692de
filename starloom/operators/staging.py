"""Staging: cast a raw table's string columns and rename them to their business names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import TextType, formatted_date, strict_cast
from starloom.functions.predicates import any_of, matching_labels
from starloom.schema import quoted


@dataclass(frozen=True)
class StagingSpec:
    """A feed's column types and renames, keyed by raw name. Unlisted columns pass through."""

    types: Mapping[str, TextType]
    renames: Mapping[str, str] = field(default_factory=dict)

    def keeping_text(self, column: str) -> StagingSpec:
        """Return a copy of the spec that leaves `column` as a raw string."""
        return replace(
            self, types={name: t for name, t in self.types.items() if name != column}
        )

    def with_dates_as(self, date_format: str) -> StagingSpec:
        """Return a copy of the spec that parses dates with `date_format`, such as `M/d/yyyy`."""
        date_cols = [
            name
            for name, text_type in self.types.items()
            if text_type.data_type == "date"
        ]
        return replace(
            self,
            types=self.types | dict.fromkeys(date_cols, formatted_date(date_format)),
        )


def is_rejected(spec: StagingSpec) -> Column:
    """Return a non-null predicate that is true if any value in a raw row fails to parse."""
    return any_of(_cast_failure_conditions(spec).values())


def stage(raw_df: DataFrame, spec: StagingSpec, strict: bool = False) -> DataFrame:
    """Cast and rename raw columns according to `spec`.

    Rows with unparseable values are dropped and can be retrieved with `rejected_rows`. With
    `strict`, they fail the job instead.
    """
    if strict:
        typed_df = raw_df.withColumns(
            {name: strict_cast(name, t) for name, t in spec.types.items()}
        )
        return typed_df.withColumnsRenamed(dict(spec.renames))

    generator, predicate, select_exprs = _build_staging_sql_parts(raw_df.columns, spec)
    return raw_df.selectExpr("*", generator).filter(predicate).selectExpr(*select_exprs)


def build_staging_query(
    raw_table: str, raw_columns: Sequence[str], spec: StagingSpec
) -> str:
    """Build the SQL equivalent of `stage` over a catalog table, as persistent views require SQL."""
    generator, predicate, select_exprs = _build_staging_sql_parts(raw_columns, spec)
    return f"SELECT {', '.join(select_exprs)} FROM (SELECT *, {generator} FROM {raw_table}) WHERE {predicate}"


def rejected_rows(raw_df: DataFrame, spec: StagingSpec) -> DataFrame:
    """Return the raw rows that `stage` drops, listing failed columns in `unreadable_columns`."""
    cast_failures = _cast_failure_conditions(spec)
    rejected_df = raw_df.filter(any_of(cast_failures.values()))
    return rejected_df.withColumn("unreadable_columns", matching_labels(cast_failures))


def find_unparseable_values(raw_df: DataFrame, spec: StagingSpec) -> DataFrame:
    """Return each raw row once per unparseable value, with `column_name` and `raw_value` added."""
    cast_failures = _cast_failure_conditions(spec)
    error_structs = [
        F.when(
            failed,
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name, failed in cast_failures.items()
    ]
    rejected_df = raw_df.filter(any_of(cast_failures.values()))
    return rejected_df.select("*", F.inline(F.array_compact(F.array(*error_structs))))


def _build_staging_sql_parts(
    raw_columns: Sequence[str], spec: StagingSpec
) -> tuple[str, str, list[str]]:
    """Return SQL for the generator of cast values, the valid-row predicate and the projection.

    The generator ensures each value is parsed once for both the filter and the projection, and only
    after any cheaper filters on other columns, which Spark pushes down below it.
    """
    aliases = {name: quoted(f"_typed_{name}") for name in spec.types}
    casts = [
        f"{t.read_sql(quoted(name))} AS {aliases[name]}"
        for name, t in spec.types.items()
    ]
    checks = [
        f"({quoted(name)} IS NULL OR {alias} IS NOT NULL)"
        for name, alias in aliases.items()
    ]
    select_exprs = [
        f"{aliases.get(name, quoted(name))} AS {quoted(spec.renames.get(name, name))}"
        for name in raw_columns
    ]
    return (
        f"inline(array(struct({', '.join(casts)})))",
        " AND ".join(checks) or "true",
        select_exprs,
    )


def _cast_failure_conditions(spec: StagingSpec) -> dict[str, Column]:
    return {
        name: text_type.is_unreadable(name) for name, text_type in spec.types.items()
    }
