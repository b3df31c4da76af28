"""A consumer that keeps running: records appended meanwhile, restarts, and the caller's own function.

Records and payloads are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyed_analytics.operators.payloads import alarm_of, handled, parse_reading_payloads
from keyed_analytics.plans.inputs import TOPIC_SCHEMA
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.topics import append_to_topic, stream_topic
from keyed_analytics.streaming.live import delivered_store, start_consumer

T0 = dt.datetime(2020, 8, 1)


def records(spark, *rows):
    return spark.createDataFrame([(i, "kind", msg, "0", seq, T0) for i, msg, seq in rows], TOPIC_SCHEMA)


def delivered(spark, root):
    return sorted((r["id"], r["said"], r["record_seq"]) for r in delivered_store(f"{root}/out").read(spark).collect())


def test_records_appended_while_it_runs_are_delivered_once_also_after_a_restart(spark):
    root = new_run_dir(spark, "live-test")
    seen = []

    def shout(record):  # no payload, nothing to deliver
        return F.when(record["msg"].isNotNull(), F.struct(F.upper(record["msg"]).alias("said")))

    def start():
        topic = stream_topic(spark, f"{root}/topic", TOPIC_SCHEMA, options={"latestFirst": "false"})
        return start_consumer(topic, shout, delivered_store(f"{root}/out"), f"{root}/subscription",
                              complete=lambda batch: seen.extend(r["record_seq"] for r in batch.collect()) or batch)

    append_to_topic(records(spark, ("a", "one", 5), ("b", None, 6)), f"{root}/topic", options={"compression": "gzip"})
    with start() as consumer:
        consumer.catch_up()
        assert delivered(spark, root) == [("a", "ONE", 5)]
        append_to_topic(records(spark, ("c", "two", 7), ("a", "one", 8)), f"{root}/topic")
        consumer.catch_up()
        assert consumer.running
    assert not consumer.running
    assert delivered(spark, root) == [("a", "ONE", 5), ("c", "TWO", 7)]
    append_to_topic(records(spark, ("d", "three", 9), ("c", "first two", 1)), f"{root}/topic")
    with start() as consumer:
        consumer.catch_up()
    assert delivered(spark, root) == [("a", "ONE", 5), ("c", "FIRST TWO", 1), ("d", "THREE", 9)]
    assert sorted(seen) == [1, 5, 7, 8, 9]


def test_a_failing_consumer_reports_its_error(spark):
    root = new_run_dir(spark, "live-failure")
    append_to_topic(records(spark, ("a", "one", 1)), f"{root}/topic")
    fail = lambda record: F.struct(F.raise_error(F.lit("made to fail")).cast("string").alias("said"))
    with pytest.raises(Exception, match="made to fail"):
        with start_consumer(stream_topic(spark, f"{root}/topic", TOPIC_SCHEMA), fail, delivered_store(f"{root}/out"), f"{root}/s") as consumer:
            consumer.catch_up()


def test_alarms_keep_json_types(spark):
    good = '{"mp_id":%s,"code":%s,"text":%s}'
    payloads = [good % (1, '"E1"', '"hot"'), good % (2, '"2"', 7), good % ('"3"', '"E3"', '""'), good % (4, 5, '"x"'), good % (5.0, '"E"', '""'),
                good % (9223372036854775808, '"E"', '""'), good % (6, '"E"', '""') + " x", good % (7, '"E"', '""') + ',{"a":1}', '{"mp_id":8}', "", None,
                '{"x":{"a":1},"code":"","mp_id":-9}']
    rows = handled(records(spark, *((str(i), p, i) for i, p in enumerate(payloads))), alarm_of).where("handled IS NOT NULL")
    assert sorted((r["record_seq"], *r["handled"]) for r in rows.collect()) == [(0, 1, "E1", "hot"), (1, 2, "2", None), (11, -9, "", None)]


def test_each_payload_is_parsed_once(spark, small):
    for part in parse_reading_payloads(spark.read.parquet(f"{small}/topic_records.parquet")):
        assert part._jdf.queryExecution().executedPlan().toString().count("from_json") == 1
