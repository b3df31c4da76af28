"""Range scans over a salted keyed table.

A salted table spreads one day over many salts, so a day range is read as "these salts and
this half-open date range". Written as one filter, Spark prunes the salt partitions and
pushes both date bounds into the Parquet scan; nothing is unioned per salt.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyed_analytics.functions.dates import in_text_range

# Parameter tables up to this many rows are broadcast to every task; larger ones are joined
# with a shuffle.
BROADCAST_PARAMETER_ROWS = 100_000


def salt_range_filter(df: DataFrame, salt: int, lo: str, hi: str, salt_col: str = "salt",
                      date_col: str = "data_date") -> DataFrame:
    """Rows stored under ``salt`` whose date text lies in ``[lo, hi)``."""
    return df.where((F.col(salt_col) == F.lit(salt)) & in_text_range(F.col(date_col), lo, hi))


def salted_range_scan(df: DataFrame, salts: Sequence[int], lo: str, hi: str, salt_col: str = "salt",
                      date_col: str = "data_date") -> DataFrame:
    """Rows under any of ``salts`` whose date lies in ``[lo, hi)``, as one filtered scan.

    Equal to the union of ``salt_range_filter`` over each salt: the branches are disjoint.
    """
    return df.where(F.col(salt_col).isin([int(s) for s in salts]) & in_text_range(F.col(date_col), lo, hi))


def serial_union(parts: Sequence[DataFrame], schema: StructType, spark: SparkSession) -> DataFrame:
    """Union DataFrames one after another by position; none gives an empty typed table."""
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.union, parts).toDF(*schema.names)


def union_queries(spark: SparkSession, sqls: Sequence[str], schema: StructType) -> DataFrame:
    """UNION ALL of the SQL queries, matched by position, under the names of ``schema``.

    Spark plans the branches together and runs them in parallel; no queries gives an
    empty table with ``schema``.
    """
    return serial_union([spark.sql(q) for q in sqls], schema, spark)


def broadcast_if_small(params: DataFrame, max_rows: int = BROADCAST_PARAMETER_ROWS) -> DataFrame:
    """Broadcast a parameter table only after counting it."""
    return F.broadcast(params) if params.count() <= max_rows else params


def rows_per_window(df: DataFrame, windows: DataFrame, salt_col: str = "salt", date_col: str = "data_date",
                    max_broadcast_rows: int = BROADCAST_PARAMETER_ROWS) -> DataFrame:
    """Every (window, row) pair where the row has the window's salt and date range.

    ``windows`` has ``window_id, salt, date_from, date_to``. One scan of ``df`` serves every
    window: rows are matched to windows of their salt by an equi-join, then filtered by the
    range, so a row selected by two overlapping windows appears once per window. Empty or
    inverted ranges select nothing.
    """
    w = windows.select(F.col("window_id"), F.col("salt").alias("_w_salt"), "date_from", "date_to")
    w = broadcast_if_small(w, max_broadcast_rows)
    cond = (df[salt_col] == w["_w_salt"]) & in_text_range(df[date_col], w["date_from"], w["date_to"])
    return df.join(w, cond, "inner").drop("_w_salt", "date_from", "date_to")


def count_rows(df: DataFrame) -> DataFrame:
    """One row with ``row_count``: every row counted, duplicates included; 0 when empty."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def window_row_counts(df: DataFrame, windows: DataFrame, salt_col: str = "salt", date_col: str = "data_date",
                      max_broadcast_rows: int = BROADCAST_PARAMETER_ROWS) -> DataFrame:
    """One row per window with the number of rows it selects (0 for windows selecting none)."""
    matched = rows_per_window(df.select(salt_col, date_col), windows, salt_col, date_col, max_broadcast_rows)
    counts = matched.groupBy("window_id").agg(F.count(F.lit(1)).alias("row_count"))
    # At most one count per window, and the window table was counted above.
    return (windows.select("window_id", "scan_name").join(broadcast_if_small(counts, max_broadcast_rows), "window_id",
                                                          "left")
            .select("window_id", "scan_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
