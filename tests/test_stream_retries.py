"""A micro-batch that runs again after a restart is reported once and changes nothing.

Spark re-runs the last batch when its offsets were logged but its commit was not; the test
produces that state by removing the last commit marker from its own checkpoint folder.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from keyed_analytics.plans.inputs import TOPIC_SCHEMA
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.topics import append_to_topic, stream_topic
from keyed_analytics.sources.versions import DeltaStore
from keyed_analytics.streaming.consume import AVAILABLE_NOW, count_micro_batches
from keyed_analytics.streaming.stateful import latest_value_stream
from tests.conftest import normalized


def _topic(spark, odd, root):
    records = spark.read.schema(TOPIC_SCHEMA).parquet(f"{odd}/topic_records.parquet")
    for shard in ("0", "1", "2", "3"):
        append_to_topic(records.where(F.col("shard_id") == shard), f"{root}/topic")
    return records


def _forget_last_commit(checkpoint: str) -> None:
    commits = sorted(Path(checkpoint, "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    checksum = last.with_name(f".{last.name}.crc")
    if checksum.exists():
        checksum.unlink()


def test_retried_batch_is_counted_once(spark, odd):
    root = new_run_dir(spark, "retry-count")
    records = _topic(spark, odd, root)
    checkpoint = f"{root}/checkpoint"

    def run():
        stream = stream_topic(spark, f"{root}/topic", TOPIC_SCHEMA, max_files_per_trigger=1)
        return count_micro_batches(stream, f"{root}/out", checkpoint, AVAILABLE_NOW)

    first = sorted(tuple(r) for r in run().collect())
    _forget_last_commit(checkpoint)
    second = sorted(tuple(r) for r in run().collect())
    assert first == second
    assert sum(n for _, n in second) == records.count()


def test_retried_batch_leaves_store_unchanged(spark, odd):
    root = new_run_dir(spark, "retry-store")
    records = _topic(spark, odd, root)
    checkpoint = f"{root}/checkpoint"

    def run():
        stream = stream_topic(spark, f"{root}/topic", TOPIC_SCHEMA, max_files_per_trigger=1)
        return latest_value_stream(stream, f"{root}/store", checkpoint, ["key"],
                                   lambda b: b.select(F.col("id").alias("key"), F.col("msg").alias("value"),
                                                      "record_seq"), "record_seq", AVAILABLE_NOW)

    first = normalized(run().collect())
    _forget_last_commit(checkpoint)
    second = normalized(run().collect())
    assert first == second
    versions = [v for v, _, _ in DeltaStore(f"{root}/store", ["key"], ["record_seq"]).commits(spark)]
    assert versions == sorted(set(versions))
    assert len(first) == records.select("id").distinct().count()
