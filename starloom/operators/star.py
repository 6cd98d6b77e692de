"""Star schema joins between a fact table and its dimensions.

A `DimensionRole` is the single definition of how a fact joins to a dimension. Reports, their SQL
views, unmatched-fact reconciliation and referential integrity checks all derive from it, so they
stay consistent.

Joining large dimensions in sequence reshuffles an ever wider row each time. A file-backed fact can
avoid this: each large dimension is joined to just the join key and row position, and the matches
are joined back on that position. Each column is then shuffled once, however many joins there are.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.screens import files_exceed
from starloom.operators.sets import union_with_label
from starloom.session import get_broadcast_threshold

FACT_ALIAS = "fact"

# A row's file and index within it. Unlike the data columns, these distinguish duplicate rows.
_ROW_POSITION_COLUMNS = ["_file", "_row"]
ROW_POSITION_EXPRS = [
    "xxhash64(_metadata.file_path) AS _file",
    "_metadata.row_index AS _row",
]


@dataclass(frozen=True)
class DimensionRole:
    """One role played by a dimension, such as order date or ship date for a date dimension.

    `read_as` wraps the fact column's SQL in a conversion when its type differs from that of `key`.
    `hashed` indicates that both columns hold a `surrogate_key`.
    """

    name: str
    fact_column: str
    table: str
    key: str
    read_as: Callable[[str], str] = str
    hashed: bool = False

    @property
    def fact_key(self) -> str:
        return self.read_as(f"{FACT_ALIAS}.{self.fact_column}")

    @property
    def condition(self) -> str:
        return f"{self.fact_key} = {self.name}.{self.key}"

    @property
    def short_key(self) -> str:
        """SQL that projects `fact_key` in its most compact form, for use before any shuffle."""
        return f"{self._shortened(self.fact_key)} AS _{self.name}_key"

    @property
    def short_condition(self) -> str:
        return f"{FACT_ALIAS}._{self.name}_key = {self._shortened(f'{self.name}.{self.key}')}"

    def columns(self, *names: str, **aliases: str) -> list[str]:
        """Return select expressions for this role's columns. Use `alias="column"` to rename one."""
        unaliased = [f"{self.name}.{name}" for name in names]
        return unaliased + [
            f"{self.name}.{name} AS {alias}" for alias, name in aliases.items()
        ]

    def _shortened(self, key: str) -> str:
        return f"unhex({key})" if self.hashed else key


@dataclass(frozen=True)
class Report:
    """A star join and its output columns, given as SQL over `fact` and the role names."""

    roles: Sequence[DimensionRole]
    columns: Sequence[str]

    def rows(self, fact: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        return star_join(fact, self.roles, tables).selectExpr(*self.columns)

    def joined_by_place(self, large_tables: Collection[str]) -> list[DimensionRole]:
        """Return the roles of `large_tables` to join by row position.

        The list is empty if there is only one such role, as a direct join takes a single shuffle.
        """
        roles = [role for role in self.roles if role.table in large_tables]
        return roles if len(roles) > 1 else []

    def stored_rows(
        self, fact: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Compute `rows` with less shuffling, for tables that are plain Parquet scans."""
        large_tables = find_large_dimensions(self.roles, tables)
        position_roles = self.joined_by_place(large_tables) if fact.inputFiles() else []
        key_exprs = [role.short_key for role in self.roles]
        base_df = fact.selectExpr("*", *ROW_POSITION_EXPRS) if position_roles else fact
        joined_df = keyed_df = (
            base_df.alias(FACT_ALIAS).selectExpr("*", *key_exprs).alias(FACT_ALIAS)
        )
        for role in self._large_first(large_tables):
            dimension = tables[role.table].alias(role.name)
            on = F.expr(role.short_condition)
            if role in position_roles:
                matches = keyed_df.join(dimension, on).select(
                    *_ROW_POSITION_COLUMNS, f"{role.name}.*"
                )
                joined_df = joined_df.join(
                    matches.alias(role.name), _ROW_POSITION_COLUMNS
                )
            elif role.table in large_tables:
                joined_df = joined_df.join(dimension, on)
            else:
                joined_df = joined_df.join(F.broadcast(dimension), on)
        return joined_df.selectExpr(*self.columns)

    def view_query(
        self,
        fact_table: str,
        tables: Mapping[str, str],
        large_tables: Collection[str],
        partition_col: str,
        extra_conditions: Mapping[DimensionRole, str],
    ) -> str:
        """Build the SQL for `stored_rows` over catalog tables, as persistent views require SQL.

        If any role is joined by row position, the fact table must expose the `ROW_POSITION_EXPRS`
        columns. A filter on `partition_col` is pushed down to every scan of the fact table.
        `extra_conditions` holds additional join predicates per role.
        """
        keys_sql = ", ".join(role.short_key for role in self.roles)
        fact_sql = (
            f"(SELECT *, {keys_sql} FROM {fact_table} AS {FACT_ALIAS}) AS {FACT_ALIAS}"
        )
        position_roles = self.joined_by_place(large_tables)
        position_cols = [partition_col, *_ROW_POSITION_COLUMNS]

        def build_join_clause(role: DimensionRole) -> str:
            key_join = (
                f"JOIN {tables[role.table]} AS {role.name} ON {role.short_condition}"
            )
            if role in extra_conditions:
                key_join += f" AND {extra_conditions[role]}"
            if role not in position_roles:
                return key_join
            projection = ", ".join(
                [*(f"{FACT_ALIAS}.{name}" for name in position_cols), f"{role.name}.*"]
            )
            join_condition = " AND ".join(
                f"{FACT_ALIAS}.{name} = {role.name}.{name}" for name in position_cols
            )
            return f"JOIN (SELECT {projection} FROM {fact_sql} {key_join}) AS {role.name} ON {join_condition}"

        broadcast_aliases = ", ".join(
            role.name for role in self.roles if role.table not in large_tables
        )
        hint = f"/*+ BROADCAST({broadcast_aliases}) */ " if broadcast_aliases else ""
        joins = map(build_join_clause, self._large_first(large_tables))
        return "\n".join(
            [f"SELECT {hint}{', '.join(self.columns)}", f"FROM {fact_sql}", *joins]
        )

    def _large_first(self, large_tables: Collection[str]) -> list[DimensionRole]:
        """Order large dimensions first, so columns of broadcast dimensions are never shuffled."""
        return sorted(self.roles, key=lambda role: role.table not in large_tables)


def find_large_dimensions(
    roles: Sequence[DimensionRole], tables: Mapping[str, DataFrame]
) -> set[str]:
    """Return the names of dimensions too large on disk to broadcast, or all if broadcasts are off.

    The size limit is three times the session's auto-broadcast threshold, because a report reads
    only some columns and a broadcast saves two shuffles of one row per fact.
    """
    threshold = 3 * get_broadcast_threshold(tables[roles[0].table].sparkSession)
    table_names = {role.table for role in roles}
    return {
        name
        for name in table_names
        if threshold < 0 or files_exceed(threshold, tables[name])
    }


def star_join(
    fact: DataFrame, roles: Sequence[DimensionRole], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Inner join the fact to each dimension. Multiple matches fan out; unmatched rows are dropped."""
    joined_df = fact.alias(FACT_ALIAS)
    for role in roles:
        dimension = tables[role.table].alias(role.name)
        joined_df = lookup(joined_df, dimension, F.expr(role.condition), "inner")
    return joined_df


def flag_missing(
    fact: DataFrame, roles: Sequence[DimensionRole], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each fact row once, with a `no_<role>` flag per role that is true when unmatched."""
    joined_df = fact.alias(FACT_ALIAS)
    for role in roles:
        keys_df = tables[role.table].select(role.key).distinct().alias(role.name)
        joined_df = lookup(joined_df, keys_df, F.expr(role.condition))
    flags = [f"{role.name}.{role.key} IS NULL AS no_{role.name}" for role in roles]
    return joined_df.selectExpr(f"{FACT_ALIAS}.*", *flags)


def find_orphan_keys(
    fact: DataFrame, roles: Sequence[DimensionRole], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the non-null foreign keys with no dimension match, and the fact row count for each.

    The fact table is scanned once and aggregated to its distinct keys before the join.
    """
    foreign_keys = [
        F.struct(
            F.lit(role.fact_column).alias("column_name"),
            F.col(role.fact_column).cast("string").alias("key_value"),
            F.expr(role.fact_key).cast("string").alias("parent_key"),
        )
        for role in roles
    ]
    key_counts = (
        fact.alias(FACT_ALIAS)
        .select(F.inline(F.array(*foreign_keys)))
        .filter(F.col("key_value").isNotNull())
        .groupBy("column_name", "key_value", "parent_key")
        .agg(F.count("*").alias("fact_rows"))
    )
    parent_keys = {
        role.fact_column: tables[role.table].selectExpr(
            f"string({role.key}) AS parent_key"
        )
        for role in roles
    }
    orphans = key_counts.join(
        union_with_label("column_name", parent_keys),
        ["column_name", "parent_key"],
        "left_anti",
    )
    return orphans.drop("parent_key")
