"""Approximate aggregates with stated error bounds.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): each task builds a sketch
per group, the shuffle carries sketches instead of values, and the final estimate comes
from the merged sketch. At ``lg_k = 14`` the relative standard error is under 1%, so a 5%
bound holds with a wide margin, and small groups stay in the sketch's exact list mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LG_K = 14


def sketchable(df: DataFrame, value_col: str) -> Column:
    """The column as sketches can count it: they skip empty texts, so every text gets a first character."""
    value = F.col(value_col)
    return F.concat(F.lit("="), value) if isinstance(df.schema[value_col].dataType, StringType) else value


def distinct_estimate(df: DataFrame, group_col: str, value_col: str, out_col: str, lg_k: int = LG_K) -> DataFrame:
    """Per group, an estimate of the number of distinct non-null ``value_col`` values."""
    sketch = F.hll_sketch_agg(sketchable(df, value_col), lg_k)
    return (df.groupBy(group_col).agg(sketch.alias("_sketch"))
            .select(group_col, F.hll_sketch_estimate("_sketch").cast("double").alias(out_col)))


def heavy_hitters(df: DataFrame, item_col: str, min_share: float, out_col: str = "count_estimate") -> DataFrame:
    """Items holding at least ``min_share`` of all rows, with their row counts.

    Counts come from a partially aggregated group-by, so they are exact and a hot item
    costs one row per task in the shuffle; the total is a scalar subquery, so the filter
    needs no join.
    """
    counts = df.groupBy(item_col).agg(F.count(F.lit(1)).alias(out_col))
    total = df.agg(F.count(F.lit(1)).alias("n"))
    threshold = total.select((F.col("n") * F.lit(min_share)).alias("t")).scalar()
    return counts.where(F.col(out_col) >= threshold).select(item_col, out_col)


def top_items(df: DataFrame, item_col: str, k: int, count_col: str = "change_count") -> DataFrame:
    """The ``k`` items with the most rows (ties to the smaller item), with ``share`` and ``rank``."""
    counts = df.groupBy(item_col).agg(F.count(F.lit(1)).alias(count_col))
    top = counts.orderBy(F.col(count_col).desc(), F.col(item_col).asc()).limit(k)
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    ranked = top.withColumn("share", F.col(count_col) / total.cast("double"))
    # The window numbers the k rows left after the limit, never the whole table.
    w = Window.orderBy(F.col(count_col).desc(), F.col(item_col).asc())
    return ranked.select(item_col, count_col, "share", F.row_number().over(w).cast("int").alias("rank"))
