"""Latest-value merges: keep one row per key, the one with the greatest ordering.

A merge is one aggregation with ``max_by`` over a struct ordering. Spark runs it with a
map-side partial aggregate, so a hot key costs at most one row per input task in the
shuffle, and the result does not depend on input order or partitioning. Because "greatest
ordering wins" is associative, merging changes in several batches gives the same table as
merging them at once, and re-applying a batch changes nothing.

A struct ordering or a payload holding text needs Spark's sort-based aggregate (the hash
aggregate only keeps fixed-width buffers). Readings merges therefore reduce each side to
one row per key first and then order by a single long, so the large steps run as hash
aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, ByteType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
    TimestampNTZType, TimestampType,
)

READING_KEY = ("salt", "data_date", "mp_id")


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Column types Spark keeps in fixed-width aggregation buffers (hash aggregate).
FIXED_WIDTH = (BooleanType, ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DateType,
               TimestampType, TimestampNTZType, DecimalType)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per distinct ``keys``: the row whose ``order`` is greatest.

    ``order`` is compared left to right with nulls lowest. Rows that tie on the whole
    ordering must agree on their values (copies), otherwise the pick among them is arbitrary.

    With a single ordering column and only fixed-width value columns, each value is taken
    with its own ``max_by`` so that Spark can use its hash aggregate; the ordering must then
    never be null (a key whose orderings are all null would get null values).
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    if len(order) == 1 and values and all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in values):
        single = _as_col(order[0])
        return df.groupBy(*keys).agg(*[F.max_by(F.col(c), single).alias(c) for c in values])
    ordering = F.struct(*[_as_col(o).alias(f"o{i}") for i, o in enumerate(order)])
    payload = F.struct(*[F.col(c) for c in values]) if values else F.struct(F.lit(True).alias("_present"))
    best = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in values])


def null_key(keys: Sequence[str]) -> Column:
    """True when any key column is null."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


# Ordering of a reading row when stores and change feeds are merged: any change beats a
# stored row; among changes the highest seq wins; among stored rows of one key the latest
# updated_at wins, then the larger energy value (null lowest).
def reading_order() -> list[Column]:
    return [F.col("seq").isNotNull(), F.col("seq"), F.col("updated_at"), F.col("energy_kwh")]


# Lowest possible seq, standing for "no change applied" in a store's single ordering.
NO_SEQ = -(2**63)


def stored_reading_order() -> list[Column]:
    """Ordering inside a readings store, where stored rows are already one per key: rows
    set by a change win by seq, rows never changed (seq null) lose to any change."""
    return [F.coalesce(F.col("seq"), F.lit(NO_SEQ))]


def reduce_stored_readings(old: DataFrame) -> DataFrame:
    """Stored readings in the merge layout reduced to one row per key (latest updated_at,
    then larger energy, null lowest)."""
    return latest_by_key(stored_readings_for_merge(old), READING_KEY, reading_order())


def stored_readings_for_merge(old: DataFrame) -> DataFrame:
    """Stored readings in the merge layout (keys, energy_kwh, seq, updated_at), seq null."""
    return old.select(*READING_KEY, "energy_kwh", F.lit(None).cast("bigint").alias("seq"), "updated_at")


def changes_for_merge(changes: DataFrame, updated_at_type: str = "timestamp_ntz") -> DataFrame:
    """Change-feed rows in the merge layout; ``updated_at`` is null so seq alone decides."""
    return changes.select(*READING_KEY, "energy_kwh", "seq",
                          F.lit(None).cast(updated_at_type).alias("updated_at"))


def reduce_changes(changes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The highest-seq change per reading key: ``keys, energy_kwh, seq`` plus ``extra``
    columns taken from that change.

    Every aggregated value is fixed-width (one ``max_by`` per column, ordered by the
    ``seq`` long), so Spark uses a hash aggregate with map-side combining; this shrinks the
    change feed, usually the largest input, before it meets the stored rows. Copies share
    a seq and agree, so ties do not matter.
    """
    seq = F.col("seq")
    return changes.groupBy(*READING_KEY).agg(
        F.max_by("energy_kwh", seq).alias("energy_kwh"), F.max(seq).alias("seq"),
        *[F.max_by(c, seq).alias(c) for c in extra])


def merge_readings(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge change rows into base rows (both in the merge layout): one row per key."""
    return latest_by_key(base.unionByName(changes), READING_KEY, reading_order())


def merge_with_counts(rows: DataFrame) -> DataFrame:
    """One row per key of stored rows in the merge layout, with ``rows_merged``: the number of its other rows.

    Rows set by changes, usually the most, are reduced by a hash aggregate of their own.
    """
    seq, n = F.col("seq"), F.count("*").alias("_n")
    changed = (rows.where(seq.isNotNull()).groupBy(*READING_KEY)
               .agg(F.max_by("energy_kwh", seq).alias("energy_kwh"), F.max(seq).alias("seq"), F.max_by("updated_at", seq).alias("updated_at"), n))
    held = (rows.where(seq.isNull()).groupBy(*READING_KEY).agg(F.max(F.struct("updated_at", "energy_kwh")).alias("_last"), n)
            .select(*READING_KEY, "_last.energy_kwh", F.lit(None).cast("bigint").alias("seq"), "_last.updated_at", "_n"))
    order = stored_reading_order()[0]
    return (changed.unionByName(held).groupBy(*READING_KEY)
            .agg(F.max_by("energy_kwh", order).alias("energy_kwh"), F.max(seq).alias("seq"), F.max_by("updated_at", order).alias("updated_at"),
                 (F.sum("_n") - 1).alias("rows_merged")))


def upsert_readings(old: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a change feed into a stored readings table.

    Returns ``(table, quarantine)``. The table has one row per key of old or changes with
    columns ``salt, data_date, mp_id, energy_kwh, seq``; a changed key takes the value of its
    highest-seq change (null included) and that seq; an unchanged key keeps its latest
    stored row with a null seq. Stored rows with a null key part go to the quarantine with
    reason ``null_key`` instead.

    Both sides are reduced to one row per key first (the change feed by a hash aggregate,
    the stored rows by their full ordering), so the final merge orders by seq alone and
    runs as a hash aggregate too.
    """
    ts_type = old.schema["updated_at"].dataType.simpleString()
    quarantine = old.where(null_key(READING_KEY)).withColumn("reason", F.lit("null_key"))
    base = reduce_stored_readings(old.where(~null_key(READING_KEY)))
    merged = latest_by_key(base.unionByName(changes_for_merge(reduce_changes(changes), ts_type)), READING_KEY,
                           stored_reading_order())
    return merged.select(*READING_KEY, "energy_kwh", "seq"), quarantine
