"""Jobs over the topic of records (``topic_records``): produce batches to a topic folder,
and consume the topic with Structured Streaming through named subscriptions.

Stream jobs read the input folder's ``topic_records.parquet`` as a file stream from its
start, run until every record available at start has been consumed, and return what their
sink holds. Progress lives in a checkpoint folder per topic and subscription.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_analytics.functions.salt import key_text, salt_of
from keyed_analytics.operators.collections import hash_columns, hash_store
from keyed_analytics.operators.payloads import alarm_of, handled, meter_message_of, parse_reading_payloads
from keyed_analytics.operators.ranges import broadcast_if_small
from keyed_analytics.operators.readings import with_readings_around
from keyed_analytics.plans.duckdb_sql import duckdb_reading_salt
from keyed_analytics.plans.inputs import METER_DB, METER_KEY, READING_KEY, TOPIC_SCHEMA, load
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.topics import append_to_topic, read_topic, stream_table, stream_topic
from keyed_analytics.sources.versions import DeltaStore
from keyed_analytics.streaming.consume import (
    AVAILABLE_NOW, EVERY_SECOND, count_micro_batches, foreach_batch_outputs, read_batch_outputs, stream_to_files,
)
from keyed_analytics.streaming.live import Consumer, delivered_store, start_consumer
from keyed_analytics.streaming.silence import silences, watch_activity
from keyed_analytics.streaming.stateful import (
    all_windowed_counts_stream, dedup_stream, distinct_ids_stream, latest_value_stream, running_counts_stream,
    validate_stream, validated_store_stream,
)

# The producer's record schema and the arrival time splitting the topic into two batches.
PRODUCER_COLUMNS = ("id", "name")
SPLIT_TIME = "2020-08-01 00:00:00"
TOPIC_DDL = "id string, name string, msg string, shard_id string, record_seq bigint, system_time timestamp_ntz"
SUBSCRIPTION = "s"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "topic_records", TOPIC_SCHEMA)


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "topic_records", TOPIC_SCHEMA)


def subscription_checkpoint(root: str, topic: str, subscription: str) -> str:
    """Where a subscription keeps its progress on a topic."""
    return f"{root}/subscriptions/{topic}/{subscription}"


def _early() -> F.Column:
    return F.col("system_time") < F.lit(SPLIT_TIME).cast("timestamp_ntz")


# ---- producing ---------------------------------------------------------------------------

TOPIC_PRODUCE_JOB_SQL = "SELECT id, name FROM topic_records"


def topic_produce_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the records, projected to the producer schema (id, name), to an empty topic
    and read the topic back."""
    topic = new_run_dir(spark, "produce") + "/topic"
    append_to_topic(_records(spark, folder).select(*PRODUCER_COLUMNS), topic)
    return read_topic(spark, topic, _records(spark, folder).select(*PRODUCER_COLUMNS).schema)


TOPIC_WRITE_SQL = "SELECT * FROM topic_records"


def topic_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append the records to an empty topic in two batches (before and after the split
    time) and read the topic back; appends never deduplicate."""
    topic = new_run_dir(spark, "topic-write") + "/topic"
    records = _records(spark, folder)
    append_to_topic(records.where(_early()), topic)
    append_to_topic(records.where(~_early()), topic)
    return read_topic(spark, topic, TOPIC_SCHEMA)


# ---- consuming to sinks --------------------------------------------------------------------

def _consume(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    run = new_run_dir(spark, name)
    stream_to_files(stream, f"{run}/sink", subscription_checkpoint(run, "topic_records", SUBSCRIPTION))
    return spark.read.parquet(f"{run}/sink")


STREAM_READ_SQL = "SELECT * FROM topic_records"


def stream_read(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the topic, consumed as a stream with a declared schema."""
    return _consume(spark, _stream(spark, folder), "stream-read")


STREAM_RECORD_SINK_SQL = "SELECT record_seq, id, msg FROM topic_records"


def stream_record_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's (record_seq, id, msg) delivered exactly once to a file sink."""
    return _consume(spark, _stream(spark, folder).select("record_seq", "id", "msg"), "record-sink")


STREAM_FIRST_FIELD_SQL = "SELECT id AS value FROM topic_records"


def first_field_as_text(records: DataFrame) -> DataFrame:
    """Each record mapped to its first field, as text."""
    return records.select(F.col(records.columns[0]).cast("string").alias("value"))


def stream_first_field(spark: SparkSession, folder: str,
                       handle: Callable[[DataFrame], DataFrame] = first_field_as_text) -> DataFrame:
    """Each streamed record as the caller's ``handle`` maps it; by default its first field (the id) as text."""
    return _consume(spark, handle(_stream(spark, folder)), "first-field")


STREAM_SELECT_COLUMN_SQL = "SELECT msg FROM topic_records"


def stream_select_column(spark: SparkSession, folder: str, column: str = "msg") -> DataFrame:
    """One named column of the stream as text (a missing column fails when declared)."""
    return _consume(spark, _stream(spark, folder).select(F.col(column).cast("string").alias(column)),
                    "select-column")


# ---- micro-batch counts and subscriptions ------------------------------------------------------

def stream_batch_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records per micro-batch, one batch per second until the topic is drained."""
    run = new_run_dir(spark, "batch-count")
    return count_micro_batches(_stream(spark, folder), f"{run}/counts",
                               subscription_checkpoint(run, "topic_records", SUBSCRIPTION), EVERY_SECOND)


def consume_and_count(spark: SparkSession, topic_stream: DataFrame, root: str, subscription: str,
                      trigger: dict | None = None,
                      handle: Callable[[DataFrame], DataFrame] = first_field_as_text) -> DataFrame:
    """Consume a topic through ``subscription``, map records with ``handle``, and count
    each micro-batch; a restart of the same subscription continues where it stopped."""
    return count_micro_batches(handle(topic_stream), f"{root}/counts/{subscription}",
                               subscription_checkpoint(root, "topic", subscription), trigger or EVERY_SECOND)


def topic_consume_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records per one-second micro-batch, consumed through subscription ``s``."""
    return consume_and_count(spark, _stream(spark, folder), new_run_dir(spark, "consume-count"), SUBSCRIPTION)


def consume_new_records(spark: SparkSession, topic: str, root: str, subscription: str, run_name: str,
                        trigger: dict | None = None) -> DataFrame:
    """Run ``subscription`` on ``topic`` once, writing what it consumes under
    ``root/<run_name>``; returns the records this run consumed."""
    out = f"{root}/{run_name}"
    foreach_batch_outputs(stream_topic(spark, topic, TOPIC_SCHEMA), lambda batch, _: {"records": batch}, out,
                          subscription_checkpoint(root, "topic", subscription), trigger or AVAILABLE_NOW)
    return read_batch_outputs(spark, f"{out}/records", TOPIC_DDL)


STREAM_RESUME_SQL = "SELECT * FROM topic_records WHERE system_time >= TIMESTAMP '2020-08-01 00:00:00'"


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the earlier records through a subscription, append the later ones to the
    topic, restart the subscription, and return what the restarted run consumed."""
    run = new_run_dir(spark, "resume")
    topic = f"{run}/topic"
    records = _records(spark, folder)
    append_to_topic(records.where(_early()), topic)
    consume_new_records(spark, topic, run, SUBSCRIPTION, "run-1")
    append_to_topic(records.where(~_early()), topic)
    return consume_new_records(spark, topic, run, SUBSCRIPTION, "run-2")


# ---- stateful consumers -------------------------------------------------------------------------

STREAM_DEDUP_REDELIVERED_SQL = (
    "SELECT * FROM topic_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_seq) = 1")


def stream_dedup_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Each producer id once: the record with the lowest record_seq, across all batches."""
    run = new_run_dir(spark, "dedup")
    out = dedup_stream(_stream(spark, folder), f"{run}/store", subscription_checkpoint(run, "topic", SUBSCRIPTION),
                       "id", "record_seq")
    return out.select(*TOPIC_SCHEMA.names)


STREAM_RUNNING_COUNT_SQL = "SELECT name, count(*) AS row_count FROM topic_records GROUP BY name"


def stream_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of records per record kind (name), redeliveries included."""
    run = new_run_dir(spark, "running-count")
    return running_counts_stream(_stream(spark, folder), "name", f"{run}/store",
                                 subscription_checkpoint(run, "topic", SUBSCRIPTION))


STREAM_KV_LATEST_SQL = (
    "SELECT 0::INTEGER AS db, id AS key, msg AS value FROM topic_records "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_seq DESC) = 1")


def stream_kv_latest(spark: SparkSession, folder: str, db: int = 0) -> DataFrame:
    """String store fed by the stream: key id, value msg, the latest arrival winning."""
    run = new_run_dir(spark, "kv-latest")

    def to_rows(batch: DataFrame) -> DataFrame:
        return batch.select(F.lit(db).cast("int").alias("db"), F.col("id").alias("key"),
                            F.col("msg").alias("value"), "record_seq")

    out = latest_value_stream(_stream(spark, folder), f"{run}/store",
                              subscription_checkpoint(run, "topic", SUBSCRIPTION), ["db", "key"], to_rows,
                              "record_seq")
    return out.select("db", "key", "value")


STREAM_MSG_VALIDATION_SQL = """
SELECT record_seq, id, (msg->>'$.mp_id')::BIGINT AS mp_id, (msg->>'$.kwh')::DOUBLE AS kwh,
       strptime(msg->>'$.event_time', '%Y-%m-%dT%H:%M:%S') AS event_time
FROM topic_records
WHERE coalesce(json_valid(msg), false) AND json_type(msg) = 'OBJECT'
  AND json_type(msg, '$.mp_id') IN ('BIGINT', 'UBIGINT')
  AND json_type(msg, '$.kwh') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(msg, '$.event_time') = 'VARCHAR'
  AND regexp_full_match(msg->>'$.event_time', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(msg->>'$.event_time', '%Y-%m-%dT%H:%M:%S') IS NOT NULL
"""


def stream_msg_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Typed meter readings parsed from streamed JSON payloads; unparsable records go to a
    quarantine with a reason."""
    run = new_run_dir(spark, "msg-validation")
    validate_stream(_stream(spark, folder), parse_reading_payloads, f"{run}/out",
                    subscription_checkpoint(run, "topic", SUBSCRIPTION))
    return read_batch_outputs(spark, f"{run}/out/good",
                              "record_seq bigint, id string, mp_id bigint, kwh double, event_time timestamp_ntz")


def approx_topic_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct producer ids per shard, from sketches kept in the stream's state."""
    run = new_run_dir(spark, "distinct-ids")
    return distinct_ids_stream(_stream(spark, folder), "shard_id", "id", "ids_estimate", f"{run}/store",
                               subscription_checkpoint(run, "topic", SUBSCRIPTION))


# Window length of the arrival report.
ARRIVAL_WINDOW = "1 hour"

STREAM_ARRIVALS_PER_HOUR_SQL = """
SELECT shard_id, time_bucket(INTERVAL 1 HOUR, system_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, system_time) + INTERVAL 1 HOUR AS window_end, count(*) AS record_count
FROM topic_records GROUP BY 1, 2, 3
"""


def stream_arrivals_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Records per shard and hour of arrival. Files of a stored topic can come in any order, so each
    micro-batch is counted by itself, without a watermark."""
    run = new_run_dir(spark, "arrivals")
    return all_windowed_counts_stream(_stream(spark, folder), "system_time", "shard_id", ARRIVAL_WINDOW, f"{run}/out",
                                      subscription_checkpoint(run, "topic", SUBSCRIPTION))


# ---- a table kept from the topic ----------------------------------------------------------------

TOPIC_READINGS_TO_TABLE_JOB_SQL = f"""
WITH readings AS (
  SELECT strftime(event_time, '%Y-%m-%d') AS data_date, t.mp_id, kwh FROM ({STREAM_MSG_VALIDATION_SQL}) t
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_seq) = 1)
SELECT {duckdb_reading_salt(60)}::BIGINT AS salt, data_date, mp_id, sum(kwh) AS energy_kwh, count(*) AS reading_count
FROM readings GROUP BY data_date, mp_id
"""


def keep_topic_energy(spark: SparkSession, topic: DataFrame, root: str, subscription: str = SUBSCRIPTION, buckets: int = 60,
                      trigger: dict | None = None) -> DataFrame:
    """Consume the topic's new records and bring the daily energy table under ``root`` up to date; returns the table.

    Readings are kept by record id, each with the values of its lowest ``record_seq``. A copy that arrives
    late but was sent earlier replaces the one counted before, and the sums are taken from what is kept.
    So they are the same whatever the order, the batches and the restarts. Other records are
    quarantined with a reason.
    """
    readings = delivered_store(f"{root}/readings")
    validated_store_stream(topic, parse_reading_payloads, readings, f"{root}/quarantine",
                           subscription_checkpoint(root, "topic", subscription), trigger)
    table = DeltaStore(f"{root}/energy", list(READING_KEY), [], partition_by="salt")
    version = readings.last_version(spark)
    if version is None:
        return spark.createDataFrame([], "salt bigint, data_date string, mp_id bigint, energy_kwh double, reading_count bigint")
    if not table.is_committed(spark, version):
        energy = (readings.read(spark).groupBy(F.date_format("event_time", "yyyy-MM-dd").alias("data_date"), "mp_id")
                  .agg(F.sum("kwh").alias("energy_kwh"), F.count("*").alias("reading_count")))
        table.write_base(energy.withColumn("salt", salt_of(key_text("data_date", "mp_id"), buckets).cast("bigint")), version)
    return table.read(spark).select(*READING_KEY, "energy_kwh", "reading_count")


def topic_readings_to_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy per meter from the topic's readings, in a table stored by salt."""
    return keep_topic_energy(spark, _stream(spark, folder), new_run_dir(spark, "topic-energy"))


# ---- a consumer that keeps running ---------------------------------------------------------

# The attributes of its meter that an alarm is delivered with.
METER_ATTRIBUTES = ("fw", "tariff", "phase")

LIVE_ALARM_JOB_SQL = f"""
WITH alarms AS (
  SELECT id, record_seq, (msg->>'$.mp_id')::BIGINT AS mp_id, msg->>'$.code' AS code,
         CASE WHEN json_type(msg, '$.text') = 'VARCHAR' THEN msg->>'$.text' END AS alarm_text
  FROM topic_records
  WHERE coalesce(json_valid(msg), false) AND json_type(msg) = 'OBJECT'
    AND json_type(msg, '$.mp_id') IN ('BIGINT', 'UBIGINT') AND json_type(msg, '$.code') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_seq) = 1),
fields AS (
  SELECT key, field, value FROM hash_ops WHERE db = {METER_DB}
  QUALIFY row_number() OVER (PARTITION BY key, field ORDER BY seq DESC) = 1)
SELECT id, mp_id, code, alarm_text,
       {", ".join(f"(SELECT value FROM fields WHERE key = '{METER_KEY}' || mp_id AND field = '{a}') AS {a}" for a in METER_ATTRIBUTES)}
FROM alarms
"""


def with_meter_attributes(spark: SparkSession, attributes_path: str, rows: DataFrame) -> DataFrame:
    """Add the stored attributes of each row's meter (``mp_id``), null where it has none.

    The stored meters are first reduced to those that ``rows`` names, so a small micro-batch doesn't
    move the whole table.
    """
    key = F.concat(F.lit(METER_KEY), F.col("mp_id").cast("string"))
    named = rows.select(key.alias("key")).distinct()
    wanted = spark.read.parquet(attributes_path).join(broadcast_if_small(named), "key", "left_semi")
    return rows.withColumn("key", key).join(wanted, "key", "left").drop("key")


def watch_alarms(spark: SparkSession, topic: DataFrame, attributes_path: str, root: str, subscription: str = SUBSCRIPTION) -> Consumer:
    """Start a consumer that delivers each alarm of the topic once, with its meter's attributes, to ``root/alarms``."""
    return start_consumer(topic, alarm_of, delivered_store(f"{root}/alarms"), subscription_checkpoint(root, "topic", subscription),
                          complete=lambda batch: with_meter_attributes(batch.sparkSession, attributes_path, batch))


def live_alarm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Watch a topic for alarms while its later records are still being appended; stop once all have been seen."""
    run = new_run_dir(spark, "live-alarms")
    fields = hash_store(load(spark, folder, "hash_ops").where(F.col("db") == METER_DB))
    hash_columns(fields, METER_DB, METER_ATTRIBUTES).write.parquet(f"{run}/attributes")
    records = _records(spark, folder)
    append_to_topic(records.where(_early()), f"{run}/topic")
    with watch_alarms(spark, stream_topic(spark, f"{run}/topic", TOPIC_SCHEMA), f"{run}/attributes", run) as consumer:
        append_to_topic(records.where(~_early()), f"{run}/topic")
        consumer.catch_up()
    return delivered_store(f"{run}/alarms").read(spark).select("id", "mp_id", "code", "alarm_text", *METER_ATTRIBUTES)


ALARM_READING_CONTEXT_JOB_SQL = """
WITH messages AS (
  SELECT id, record_seq, (msg->>'$.mp_id')::BIGINT AS mp_id, try_strptime(msg->>'$.event_time', '%Y-%m-%dT%H:%M:%S') AS event_time,
         CASE WHEN json_type(msg, '$.code') = 'VARCHAR' THEN msg->>'$.code' END AS code,
         CASE WHEN json_type(msg, '$.kwh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (msg->>'$.kwh')::DOUBLE END AS kwh
  FROM topic_records
  WHERE coalesce(json_valid(msg), false) AND json_type(msg) = 'OBJECT' AND json_type(msg, '$.mp_id') IN ('BIGINT', 'UBIGINT')
    AND json_type(msg, '$.event_time') = 'VARCHAR'
    AND regexp_full_match(msg->>'$.event_time', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(msg->>'$.event_time', '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
alarms AS (SELECT * FROM messages WHERE code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_seq) = 1),
once AS (SELECT * FROM messages WHERE kwh IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_seq) = 1),
readings AS (SELECT mp_id, event_time, kwh FROM once QUALIFY row_number() OVER (PARTITION BY mp_id, event_time ORDER BY record_seq) = 1)
SELECT a.id, a.mp_id, a.code, a.event_time, b.event_time AS before_time, b.kwh AS before_kwh, f.event_time AS after_time, f.kwh AS after_kwh
FROM alarms a ASOF LEFT JOIN readings b ON a.mp_id = b.mp_id AND a.event_time >= b.event_time
ASOF LEFT JOIN readings f ON a.mp_id = f.mp_id AND a.event_time < f.event_time
"""


def alarm_reading_context_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each alarm of the topic with its meter's last reading before it and the first one after, to tell real faults from false alarms.

    Redelivered records count once, as they first arrived.
    """
    messages = (handled(_records(spark, folder).select("id", "msg", "record_seq"), meter_message_of, "m")
                .where("m IS NOT NULL").select("id", "record_seq", "m.*"))

    def first_of_each(rows: DataFrame, *keys: str) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(F.min_by(F.struct(*others), "record_seq").alias("_r")).select(*keys, "_r.*")

    alarms = first_of_each(messages.where("code IS NOT NULL").drop("kwh"), "id").select("id", "mp_id", "code", "event_time")
    readings = first_of_each(messages.where("kwh IS NOT NULL").drop("code"), "id").drop("id")
    return with_readings_around(alarms, first_of_each(readings, "mp_id", "event_time").drop("record_seq")).select(
        "id", "mp_id", "code", "event_time", "before_time", "before_kwh", "after_time", "after_kwh")


SILENT_METER_JOB_SQL = """
WITH messages AS (
  SELECT DISTINCT (msg->>'$.mp_id')::BIGINT AS mp_id, try_strptime(msg->>'$.event_time', '%Y-%m-%dT%H:%M:%S') AS silent_from
  FROM topic_records
  WHERE coalesce(json_valid(msg), false) AND json_type(msg) = 'OBJECT' AND json_type(msg, '$.mp_id') IN ('BIGINT', 'UBIGINT')
    AND json_type(msg, '$.event_time') = 'VARCHAR'
    AND regexp_full_match(msg->>'$.event_time', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(msg->>'$.event_time', '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
spans AS (SELECT *, lead(silent_from) OVER (PARTITION BY mp_id ORDER BY silent_from) AS silent_to FROM messages)
SELECT * FROM spans WHERE coalesce(silent_to, (SELECT max(system_time) FROM topic_records)) > silent_from + INTERVAL 14 DAYS
"""


def silent_meter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of more than 14 days between a meter's messages, or since its last one, so that dead meters are found."""
    run = new_run_dir(spark, "silent-meters")
    watch_activity(_stream(spark, folder), run, subscription_checkpoint(run, "topic", SUBSCRIPTION), AVAILABLE_NOW).wait()
    return silences(spark, run)
