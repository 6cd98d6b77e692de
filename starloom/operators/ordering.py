"""Rank, quantile and lead operations for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup

# Values are ranked in log-scale bands 0.1% wide. Any decimal type spans fewer than 200,000 bands.
_BANDS_PER_LOG_UNIT = 1000


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `count` rows per group, with a 1-based row number in `rank_col`.

    Spark applies the limit in each task before the shuffle, so only candidate rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def preview(df: DataFrame, group_by: Sequence[str] = (), count: int = 20) -> DataFrame:
    """Return each group's first `count` rows in deterministic order: by all columns, nulls last."""
    order_by = [F.asc_nulls_last(name) for name in df.columns if name not in group_by]
    return top_per_group(df, group_by, order_by, count, "preview_no").select(
        "preview_no", *df.columns
    )


def with_rank(
    df: DataFrame, group_by: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add the SQL `RANK` within each group by descending `value_col`, which must be non-null."""
    keyed_df = df.withColumn("_group", F.struct(*group_by))
    ranked_df = lookup(
        keyed_df,
        _cumulative_value_counts(keyed_df, value_col),
        ["_group", value_col],
        "inner",
    )
    return ranked_df.select(*df.columns, (F.col("_above") + 1).alias(rank_col))


def quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute `row_count` and exact named quantiles of a decimal column per group, ignoring nulls.

    Each quantile is the smallest value in the group whose cumulative distribution reaches the given
    probability. Only distinct values are shuffled and, unlike with a sketch of doubles, no
    precision is lost.
    """
    non_null_df = df.filter(F.isnotnull(value_col))
    counts_df = _cumulative_value_counts(
        non_null_df.withColumn("_group", F.struct(*group_by)), value_col
    )
    quantile_exprs = [
        F.min(
            F.when(F.expr(f"_total - _above >= {p} * _total"), F.col(value_col))
        ).alias(name)
        for name, p in probabilities.items()
    ]
    quantiles_df = counts_df.groupBy("_group").agg(
        F.max("_total").alias("row_count"), *quantile_exprs
    )
    return quantiles_df.select("_group.*", "row_count", *probabilities)


def with_next_timestamp(
    df: DataFrame, key: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add each key's next timestamp as `output_col`, or null for the key's last row.

    The key and timestamp must be non-null and unique together. A plain `lead` would sort all of a
    key's rows in one task, so the window is also partitioned by day. The last row of each day falls
    back to the first timestamp of the key's next day.
    """
    dated_df = df.withColumn("_day", F.to_date(time_col))
    daily_df = dated_df.groupBy(*key, "_day").agg(F.min(time_col).alias("_first"))
    next_day_first = F.lead("_first").over(Window.partitionBy(*key).orderBy("_day"))
    next_in_day = F.lead(time_col).over(
        Window.partitionBy(*key, "_day").orderBy(time_col)
    )
    joined_df = dated_df.join(
        daily_df.select(*key, "_day", next_day_first.alias("_next_day")), [*key, "_day"]
    )
    return joined_df.select(
        *df.columns, F.coalesce(next_in_day, "_next_day").alias(output_col)
    )


def _cumulative_value_counts(df: DataFrame, value_col: str) -> DataFrame:
    """Count the greater rows (`_above`) and all rows (`_total`) per distinct value in a `_group`.

    A plain window would sort each group in one task. Instead, running counts are computed within
    narrow bands, and only the band totals are accumulated across the group.
    """
    band = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT
    )
    value_counts = (
        df.groupBy("_group", value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", band)
    )
    band_counts = (
        value_counts.groupBy("_group", "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            "_group",
            "_band",
            _count_rows_above(["_group"], "_band").alias("_above_band"),
            F.sum("_rows").over(Window.partitionBy("_group")).alias("_total"),
        )
    )
    return (
        value_counts.withColumn(
            "_above_in_band", _count_rows_above(["_group", "_band"], value_col)
        )
        .join(band_counts, ["_group", "_band"])
        .select(
            "_group",
            value_col,
            F.expr("_above_band + _above_in_band AS _above"),
            "_total",
        )
    )


def _count_rows_above(group_by: Sequence[str], order_col: str) -> Column:
    desc_window = Window.partitionBy(*group_by).orderBy(F.desc(order_col))
    return F.sum("_rows").over(desc_window) - F.col("_rows")
