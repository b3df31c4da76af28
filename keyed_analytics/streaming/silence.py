"""Meters that stop sending: what a consumer remembers of each meter, and the silences that follow from it.

Of each meter and day only the first and the last message are kept, as no silence of a day or more can lie
between two messages of one day. That is all a late message can change, so the report is right however late and in
whatever order messages arrive, and what is kept grows with meters and days, not with messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyed_analytics.operators.payloads import handled, meter_message_of
from keyed_analytics.sources.versions import DeltaStore
from keyed_analytics.streaming.consume import EVERY_SECOND
from keyed_analytics.streaming.live import Consumer
from keyed_analytics.streaming.stateful import commit_batch


def _edges(root: str) -> DeltaStore:
    """The first and the last message of each meter and day, in a row each."""
    at = F.col("event_time")
    second = F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    return DeltaStore(f"{root}/edges", ["mp_id", "day", "is_last"], [F.when(F.col("is_last"), second).otherwise(-second)])


def _arrivals(root: str) -> DeltaStore:
    """The latest arrival of each shard."""
    return DeltaStore(f"{root}/arrivals", ["shard_id"], ["system_time"])


def watch_activity(topic: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> Consumer:
    """Start a consumer that remembers under ``root`` when each meter has sent messages.

    A message is a record whose ``msg`` names a meter and a real time. ``silences`` can be asked for at any
    time, also while the consumer runs. A batch that is repeated after a restart changes nothing.
    """
    def remember(batch: DataFrame, batch_id: int) -> None:
        sent = handled(batch.select("msg"), meter_message_of, "m").where("m IS NOT NULL")
        edges = sent.select("m.mp_id", F.to_date("m.event_time").alias("day"), F.explode(F.array(F.lit(False), F.lit(True))).alias("is_last"),
                            "m.event_time")
        # The clock goes on last: a report made in between must not take new messages for missing ones.
        commit_batch(_edges(root), edges, batch_id + 1)
        commit_batch(_arrivals(root), batch.select("shard_id", "system_time"), batch_id + 1)

    return Consumer(topic.writeStream.option("checkpointLocation", checkpoint).foreachBatch(remember)
                    .trigger(**(trigger or EVERY_SECOND)).start())


def silences(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """Every silence of more than ``days`` days (one or more): ``(mp_id, silent_from, silent_to)``, by what is known now.

    It lies between two messages of a meter. One that is still open, with ``silent_to`` null, began more than
    ``days`` days before the latest arrival of any record.
    """
    if _arrivals(root).last_version(spark) is None:
        return spark.createDataFrame([], "mp_id bigint, silent_from timestamp_ntz, silent_to timestamp_ntz")
    now = _arrivals(root).read(spark).agg(F.max("system_time")).scalar()
    by_time = Window.partitionBy("mp_id").orderBy("event_time")  # two rows for each day
    return (_edges(root).read(spark)
            .select("mp_id", F.col("event_time").alias("silent_from"), F.lead("event_time").over(by_time).alias("silent_to"))
            .where(F.coalesce("silent_to", now) > F.timestamp_add("DAY", F.lit(days), F.col("silent_from"))))
