"""Stateful stream consumers.

Keyed results (latest value per key, first record per id, merged change feeds, running
aggregates) are kept in a ``DeltaStore``: every micro-batch commits one version holding
only the keys it changed, so a batch costs the size of the batch, a retried batch changes
nothing once its version is committed, and the result after the stream is the store's last version. Running
aggregates and sketches are carried between batches by Spark's own checkpointed state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_analytics.functions.dates import instant_as_wall_clock, wall_clock_as_instant
from keyed_analytics.operators.merge import (
    READING_KEY, changes_for_merge, null_key, reduce_stored_readings, stored_reading_order,
)
from keyed_analytics.operators.readings import day_of
from keyed_analytics.operators.sketches import LG_K, sketchable
from keyed_analytics.sources.versions import DeltaStore
from keyed_analytics.streaming.consume import batch_folder, foreach_batch_outputs, read_batch_outputs, run_stream

VERSION_COL = "_batch_version"

# Micro-batches between rewrites of a stream-fed store as one base; in between, a batch
# commits only the keys it changed.
COMPACT_EVERY = 64


def commit_batch(store: DeltaStore, rows: DataFrame, version: int, compact_every: int = COMPACT_EVERY) -> None:
    """Commit one micro-batch's rows as ``version`` of ``store``.

    Every ``compact_every`` versions the merged store is written as a new base instead of a
    delta, which bounds how many deltas a reader merges. A retried batch whose version is
    already committed changes nothing.
    """
    spark = rows.sparkSession
    if store.is_committed(spark, version):
        return
    if version % compact_every == 0 and store.last_version(spark) is not None:
        current = store.read(spark)
        store.write_base(current.unionByName(rows.select(*current.columns)), version, reduced=False)
    else:
        store.write_delta(rows, version)


def upsert_stream(stream: DataFrame, store: DeltaStore, to_rows: Callable[[DataFrame], DataFrame],
                  checkpoint: str, trigger: dict | None = None, output_mode: str = "append",
                  first_version: int = 1, compact_every: int = COMPACT_EVERY) -> None:
    """Commit ``to_rows(batch)`` as one store version per micro-batch (see ``commit_batch``)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(store, to_rows(batch), first_version + batch_id, compact_every)

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    run_stream(writer, trigger)


def latest_value_stream(stream: DataFrame, store_root: str, checkpoint: str, keys: list[str],
                        to_rows: Callable[[DataFrame], DataFrame], order_col: str,
                        trigger: dict | None = None) -> DataFrame:
    """Key-value store fed by a stream: for each key, the row with the highest ``order_col``."""
    store = DeltaStore(store_root, keys, [order_col])
    upsert_stream(stream, store, to_rows, checkpoint, trigger)
    return store.read(stream.sparkSession)


def dedup_stream(stream: DataFrame, store_root: str, checkpoint: str, id_col: str, order_col: str,
                 trigger: dict | None = None) -> DataFrame:
    """One record per id across all batches and restarts: the one with the lowest ``order_col``."""
    store = DeltaStore(store_root, [id_col], [-F.col(order_col)])
    upsert_stream(stream, store, lambda b: b, checkpoint, trigger)
    return store.read(stream.sparkSession)


def apply_changes_stream(changes: DataFrame, initial: DataFrame, store_root: str, checkpoint: str,
                         quarantine_path: str, trigger: dict | None = None) -> DataFrame:
    """Merge a change-feed stream into a readings table, one committed version per batch.

    Version 0 is the initial table with null-key rows quarantined; each micro-batch adds
    its changes, and the highest seq wins whatever the arrival order or batch split.
    """
    spark = changes.sparkSession
    store = DeltaStore(store_root, list(READING_KEY), stored_reading_order(), partition_by="salt")
    if store.last_version(spark) is None:
        initial.where(null_key(READING_KEY)).withColumn("reason", F.lit("null_key")) \
            .write.mode("overwrite").parquet(quarantine_path)
        store.write_base(reduce_stored_readings(initial.where(~null_key(READING_KEY))), 0)
    ts_type = initial.schema["updated_at"].dataType.simpleString()
    upsert_stream(changes, store, lambda b: changes_for_merge(b, ts_type), checkpoint, trigger)
    return store.read(spark).select(*READING_KEY, "energy_kwh", "seq")


def running_counts_stream(stream: DataFrame, key_col: str, store_root: str, checkpoint: str,
                          trigger: dict | None = None) -> DataFrame:
    """Running row count per ``key_col`` value (null values form one group)."""
    counts = stream.groupBy(key_col).agg(F.count(F.lit(1)).alias("row_count"))
    store = DeltaStore(store_root, [key_col], [VERSION_COL])

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(store, batch.withColumn(VERSION_COL, F.lit(batch_id)), batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    run_stream(writer, trigger)
    return store.read(stream.sparkSession).select(key_col, "row_count")


def distinct_ids_stream(stream: DataFrame, group_col: str, id_col: str, out_col: str, store_root: str,
                        checkpoint: str, trigger: dict | None = None, lg_k: int = LG_K) -> DataFrame:
    """Per group, an estimate of the distinct ids seen so far, from sketches kept in state."""
    sketches = stream.groupBy(group_col).agg(F.hll_sketch_agg(sketchable(stream, id_col), lg_k).alias("_sketch"))
    store = DeltaStore(store_root, [group_col], [VERSION_COL])

    def write(batch: DataFrame, batch_id: int) -> None:
        estimates = batch.select(group_col, F.hll_sketch_estimate("_sketch").cast("double").alias(out_col),
                                 F.lit(batch_id).alias(VERSION_COL))
        commit_batch(store, estimates, batch_id)

    writer = sketches.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    run_stream(writer, trigger)
    return store.read(stream.sparkSession).select(group_col, out_col)


def validate_stream(stream: DataFrame, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]], out_root: str,
                    checkpoint: str, trigger: dict | None = None) -> None:
    """Write each batch's good rows to ``out_root/good`` and rejects to ``out_root/quarantine``."""
    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        good, bad = split(batch)
        return {"good": good, "quarantine": bad}

    foreach_batch_outputs(stream, outputs, out_root, checkpoint, trigger)


def windowed_counts_stream(stream: DataFrame, time_col: str, group_col: str, window: str, lateness: str,
                           store_root: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Records per ``group_col`` and tumbling ``window`` of event time ``time_col``.

    A watermark of ``lateness`` bounds the state: windows older than the watermark are
    dropped from state, and records arriving behind it are not counted. Each micro-batch's
    updated windows are committed to a keyed store, so the result after the stream holds
    the final count of every window. A ``time_col`` without time zone is read as UTC wall
    clock, and window bounds are returned the same way.
    """
    event = stream.schema[time_col].dataType.simpleString()
    instant = wall_clock_as_instant(F.col(time_col)) if event == "timestamp_ntz" else F.col(time_col)
    as_out = instant_as_wall_clock if event == "timestamp_ntz" else (lambda c: c)
    counts = (stream.withColumn("_event", instant).withWatermark("_event", lateness)
              .groupBy(F.window("_event", window).alias("w"), group_col)
              .agg(F.count(F.lit(1)).alias("record_count")))
    store = DeltaStore(store_root, [group_col, "window_start"], [VERSION_COL])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(group_col, as_out(F.col("w.start")).alias("window_start"),
                            as_out(F.col("w.end")).alias("window_end"), "record_count",
                            F.lit(batch_id).alias(VERSION_COL))
        commit_batch(store, rows, batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    run_stream(writer, trigger)
    return store.read(stream.sparkSession).select(group_col, "window_start", "window_end", "record_count")


def all_windowed_counts_stream(stream: DataFrame, time_col: str, group_col: str, window: str, out_root: str,
                               checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Records per ``group_col`` and tumbling ``window`` of ``time_col``, however late they arrive.

    Each micro-batch is counted by itself and its counts are stored under its id; the result
    sums them. So no state is kept between batches, and the order and number of batches don't matter.
    """
    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        counts = batch.groupBy(F.window(time_col, window).alias("w"), group_col).agg(F.count(F.lit(1)).alias("record_count"))
        return {"counts": counts.select(group_col, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                        "record_count")}

    foreach_batch_outputs(stream, outputs, out_root, checkpoint, trigger)
    group, time = (stream.schema[c].dataType.simpleString() for c in (group_col, time_col))
    counts = read_batch_outputs(stream.sparkSession, f"{out_root}/counts",
                                f"`{group_col}` {group}, window_start {time}, window_end {time}, record_count bigint")
    return counts.groupBy(group_col, "window_start", "window_end").agg(F.sum("record_count").alias("record_count"))


def lateness_counts_stream(changes: DataFrame, most_days_late: int, out_root: str, checkpoint: str,
                           trigger: dict | None = None) -> DataFrame:
    """Changes per data day, accepted and dropped: ``(data_day, change_count, dropped_count)``.

    A change is dropped if its day began more than ``most_days_late`` days before its own
    ``changed_at``, so neither other changes nor the order of files decide. Dropped changes are
    written whole to ``out_root/dropped``. Copies of a change (equal ``seq``) count once, also
    across batches; changes without a real day are never dropped.
    """
    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        dated = batch.withColumn("data_day", day_of(F.col("data_date")))
        limit = F.timestamp_add("DAY", F.lit(-most_days_late), F.col("changed_at"))
        late = F.coalesce(F.col("data_day").cast("timestamp_ntz") < limit, F.lit(False))
        return {"accepted": dated.where(~late).select("seq", "data_day").distinct(), "dropped": dated.where(late)}

    foreach_batch_outputs(changes, outputs, out_root, checkpoint, trigger)
    spark = changes.sparkSession
    accepted, dropped = (read_batch_outputs(spark, f"{out_root}/{name}", "seq bigint, data_day date").withColumn("_dropped", F.lit(flag))
                         for name, flag in (("accepted", 0), ("dropped", 1)))
    once = accepted.unionByName(dropped).distinct()
    return once.groupBy("data_day").agg(F.sum(1 - F.col("_dropped")).alias("change_count"), F.sum("_dropped").alias("dropped_count"))


def validated_store_stream(stream: DataFrame, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]], store: DeltaStore,
                           quarantine: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Commit each batch's good rows to a keyed store and write its rejects to ``quarantine``, one folder per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = split(batch)
        bad.write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
        commit_batch(store, good, batch_id + 1)

    run_stream(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger)
