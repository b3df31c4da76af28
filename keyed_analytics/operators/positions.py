"""Numbering rows within groups without sending a whole group to one task.

A window ``row_number() OVER (PARTITION BY group ORDER BY x)`` puts every row of a group in
one task; a list written by all producers can hold a large share of the data, so that task
would run alone for most of the job. Instead, rows are range-partitioned on
``(group, order)``, which spreads a hot group over several consecutive tasks. Each task
numbers its rows locally (rows arrive sorted), and the rows of the same group in earlier
tasks are added as an offset. Only the first and last group of a task can continue into
another task, so the offset table holds at most two rows per task and is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyed_analytics.session import work_root

PART = "_task"
LOCAL = "_local_no"


def _number_sorted_batches(group_cols: list[str]):
    """Number rows arriving sorted by (group, order), continuing a group across batches.

    The returned function runs in Python workers; it refers only to pandas and to names
    defined here, so workers need nothing but pandas installed.
    """
    local_col = LOCAL

    def same_value(a, b) -> bool:
        return (pd.isna(a) and pd.isna(b)) if (pd.isna(a) or pd.isna(b)) else a == b

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried_key, carried_count = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[group_cols]
            local = pdf.groupby(group_cols, sort=False, dropna=False).cumcount().astype("int64") + 1
            first_key = tuple(keys.iloc[0])
            if carried_key is not None and all(same_value(a, b) for a, b in zip(first_key, carried_key)):
                same = pd.Series(True, index=pdf.index)
                for col, value in zip(group_cols, first_key):
                    same &= keys[col].isna() if pd.isna(value) else (keys[col] == value)
                first_run = same.cumprod().astype(bool)
                local = local + first_run.astype("int64") * carried_count
            carried_key, carried_count = tuple(keys.iloc[-1]), int(local.iloc[-1])
            yield pdf.assign(**{local_col: local.values})
    return number


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str):
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[prefix + c])
        cond = part if cond is None else cond & part
    return cond


def number_within_groups(df: DataFrame, group_cols: Sequence[str], order_col: str, out_col: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each group in ascending ``order_col``.

    ``order_col`` values must be unique within a group (deduplicate first). The staged,
    locally numbered rows are checkpointed, so the numbering and the offsets come from the
    same partitioning even if tasks are retried.
    """
    group_cols = list(group_cols)
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *group_cols, order_col)
              .sortWithinPartitions(*group_cols, order_col)
              .withColumn(PART, F.spark_partition_id()))
    out_schema = StructType(ranged.schema.fields + [StructField(LOCAL, LongType(), False)])
    local = ranged.mapInPandas(_number_sorted_batches(group_cols), out_schema).checkpoint(eager=True)

    edges = local.groupBy(PART).agg(F.min(F.struct(*group_cols)).alias("first"),
                                    F.max(F.struct(*group_cols)).alias("last"))
    edge_groups = (edges.select(PART, F.explode(F.array("first", "last")).alias("g"))
                   .select(*[F.col(PART).alias(f"_e{PART}")],
                           *[F.col("g")[c].alias(f"_e{c}") for c in group_cols]).distinct())
    on_edges = _null_safe_on(local, edge_groups, [PART, *group_cols], prefix="_e")
    counts = (local.join(F.broadcast(edge_groups), on_edges, "left_semi")
              .groupBy(PART, *group_cols).agg(F.max(LOCAL).alias("_n")))
    earlier = Window.partitionBy(*group_cols).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .where(F.col("_offset") > 0)
               .select(F.col(PART).alias(f"_f{PART}"), *[F.col(c).alias(f"_f{c}") for c in group_cols], "_offset"))
    on_offsets = _null_safe_on(local, offsets, [PART, *group_cols], prefix="_f")
    joined = local.join(F.broadcast(offsets), on_offsets, "left")
    return joined.select(*df.columns, (F.col(LOCAL) + F.coalesce(F.col("_offset"), F.lit(0))).alias(out_col))
