"""Declared schemas: an ordered mapping from column name to Spark type, as in `df.dtypes`."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def text_sql(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for DataFrame readers and CREATE TABLE."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local rows, such as metrics or settings.

    Using Arrow embeds the rows in the query plan, so their size is known and no task runs Python.
    """
    rows = list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
