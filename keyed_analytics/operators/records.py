"""Typed records from delimited text, and typed rows stored as keyed hash entries.

``parse_delimited`` turns lines into rows of a declared schema with column expressions
only. ``rows_to_entries`` stores each row as hash entries under ``table:keyvalue`` (one
entry per non-key column, values as text), and ``entries_to_rows`` rebuilds the typed rows
from such entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from keyed_analytics.functions.text import split_fields, strict_int
from keyed_analytics.operators.merge import latest_by_key

KEY_JOIN = ":"


def _typed(raw: Column, data_type) -> Column:
    if isinstance(data_type, IntegerType):
        return strict_int(raw)
    return raw.try_cast(data_type)


def parse_delimited(lines: DataFrame, schema: StructType, separator_regex: str, line_col: str = "line",
                    keep: tuple[str, ...] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """Split each line and type its fields; returns ``(rows, quarantine)``.

    A line is good when it has exactly one field per schema column after trailing empty
    fields are dropped and every field converts to its declared type (an int needs an
    optional sign and ASCII digits within 32-bit range). Good lines give ``keep`` columns
    plus the schema columns; bad lines go to the quarantine with ``keep``, the line and a
    ``reason``.
    """
    parts = split_fields(F.col(line_col), separator_regex)
    staged = lines.select(*keep, line_col, parts.alias("_parts"))
    typed = [_typed(F.get(F.col("_parts"), i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    staged = staged.select(*keep, line_col, F.size("_parts").alias("_n"), *typed)
    bad_field = None
    for f in reversed(schema.fields):
        bad_field = F.when(F.col(f.name).isNull(), F.lit(f"bad_{f.name}")).otherwise(bad_field)
    wrong_count = F.col("_n") != F.lit(len(schema.fields))
    reason = F.when(F.col(line_col).isNull(), F.lit("null_line")).when(wrong_count, F.lit("field_count")) \
        .otherwise(bad_field)
    checked = staged.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull()).select(*keep, *schema.names)
    bad = checked.where(F.col("reason").isNotNull()).select(*keep, line_col, "reason")
    return good, bad


def latest_row_per_key(rows: DataFrame, key_column: str, order_column: str) -> DataFrame:
    """One row per key value: the one with the highest ``order_column``."""
    return latest_by_key(rows, [key_column], [order_column])


def rows_to_entries(rows: DataFrame, table: str, key_column: str) -> DataFrame:
    """Hash entries ``(key, field, value)`` for typed rows: key ``table:keyvalue``, one
    entry per other column with its value as text (null kept)."""
    fields = [c for c in rows.columns if c != key_column]
    entry = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                                for c in fields]))
    key = F.concat(F.lit(table + KEY_JOIN), F.col(key_column))
    return rows.select(key.alias("key"), entry.alias("_e")).select("key", "_e.field", "_e.value")


def entries_to_rows(entries: DataFrame, table: str, schema: StructType, key_column: str) -> DataFrame:
    """Typed rows rebuilt from entries stored under ``table:``; columns as in ``schema``.

    Entries of one key are pivoted back into one row, values cast to the declared types;
    a key whose fields are all null still gives a row.
    """
    prefix = table + KEY_JOIN
    fields = [f for f in schema.fields if f.name != key_column]
    mine = entries.where(F.col("key").startswith(prefix))
    pivoted = mine.groupBy("key").agg(*[
        F.max(F.when(F.col("field") == F.lit(f.name), F.col("value"))).alias(f.name) for f in fields])
    key_value = F.expr(f"substring(key, {len(prefix) + 1})")
    cols = []
    for f in schema.fields:
        c = key_value if f.name == key_column else F.col(f.name)
        cols.append(c.cast(f.dataType).alias(f.name))
    return pivoted.select(*cols)
