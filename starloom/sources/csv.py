"""Parse CSV lines and validate them against a declared raw schema.

Fields map to columns by position, regardless of the header. Values are not trimmed, empty fields
become null, and only timestamps are cast: all other columns remain strings until staging.

Batch loads, streams and validation all split lines with the same regex. Spark's CSV reader loses
the line numbers of malformed lines, drops spaces after a closing quote and fails on very wide lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import ISO_TIMESTAMP
from starloom.functions.predicates import any_of
from starloom.schema import Schema, quoted
from starloom.sources.landing import DELIVERY_KEY

# Embedded quotes are escaped by doubling, and an unterminated quote runs to the end of the line.
# Text after the closing quote is part of the value, and backslash is not an escape character.
_COMMA_AND_FIELD = r',((?:"(?:[^"]++|"")*+"?)?[^,]*)'
_QUOTED_AND_REST = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'


def is_blank() -> Column:
    """Check whether `line_text` is empty or contains only spaces."""
    return F.trim("line_text") == ""


def is_data(is_blank_line: Column) -> Column:
    """Check whether a line should be loaded. The header and blank lines are skipped."""
    return (F.col("line_no") > 1) & ~is_blank_line


def parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Add the parsed schema columns and a rejection `reason`, which is null for valid lines."""
    # Generators evaluate each step once; a plain projection would be re-evaluated for each filter.
    split_df = lines.selectExpr(
        "*", f"explode(array({_fields('line_text')})) AS _fields"
    )
    value_exprs = [
        f"{_field_value_sql(f'get(_fields, {i})')} AS {quoted(name)}"
        for i, name in enumerate(schema)
    ]
    fields_df = split_df.selectExpr(
        "*", f"inline(array(struct({', '.join(value_exprs)})))"
    )
    timestamp_cols = [
        name
        for name, data_type in schema.items()
        if data_type == ISO_TIMESTAMP.data_type
    ]
    reason = (
        F.when(F.size("_fields") < len(schema), "too_few_fields")
        .when(F.size("_fields") > len(schema), "too_many_fields")
        .when(any_of(map(ISO_TIMESTAMP.is_unreadable, timestamp_cols)), "bad_timestamp")
    )
    timestamp_casts = {name: ISO_TIMESTAMP.read(name) for name in timestamp_cols}
    return fields_df.withColumns({"reason": reason, **timestamp_casts}).drop("_fields")


def parse_data_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Apply `parse_lines`, skipping the header and blank lines."""
    return parse_lines(lines.filter(is_data(is_blank())), schema)


def select_valid_rows(parsed_df: DataFrame, schema: Schema) -> DataFrame:
    """Return valid lines as raw table rows, with their delivery's arrival time and file name."""
    return parsed_df.filter(F.col("reason").isNull()).select(
        *schema, F.col("arrived_at").alias("loaded_at"), "file_name"
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines unchanged, with their delivery, line number and rejection reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *DELIVERY_KEY, "line_no", "reason", "line_text"
    )


def detect_header_drift(lines: DataFrame, schema: Schema) -> DataFrame:
    """Return header fields that differ from the schema, ignoring ASCII case and space padding."""
    headers_df = lines.groupBy(*DELIVERY_KEY).agg(
        F.min_by("line_text", "line_no").alias("header")
    )
    header_names = F.expr(
        f"transform({_fields('header')}, field -> {_field_value_sql('field')})"
    )
    name_pairs = F.arrays_zip(
        F.lit(list(schema)).alias("expected_name"),
        F.transform(header_names, _normalize_column_name).alias("found_name"),
    )
    return (
        headers_df.select(
            *DELIVERY_KEY, F.posexplode(name_pairs).alias("place", "pair")
        )
        .select(*DELIVERY_KEY, (F.col("place") + 1).alias("field_no"), "pair.*")
        .filter(~F.col("expected_name").eqNullSafe(F.col("found_name")))
    )


def _fields(line_expr: str) -> str:
    """Build SQL that splits a line into a variable-length array of raw fields."""
    return f"regexp_extract_all(',' || {line_expr}, r'{_COMMA_AND_FIELD}', 1)"


def _field_value_sql(field_expr: str) -> str:
    """Build SQL that unquotes a raw field from `_fields` and converts an empty value to null."""
    quoted_part, trailing_part = (
        f"regexp_extract({field_expr}, r'{_QUOTED_AND_REST}', {group})"
        for group in (1, 2)
    )
    unquoted = f"""replace({quoted_part}, '""', '"') || {trailing_part}"""
    return (
        f"""nullif(if(startswith({field_expr}, '"'), {unquoted}, {field_expr}), '')"""
    )


def _normalize_column_name(value: Column) -> Column:
    return F.nullif(
        F.translate(F.trim(value), ascii_uppercase, ascii_lowercase), F.lit("")
    )
