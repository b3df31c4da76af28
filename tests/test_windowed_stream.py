"""Windowed arrival counts with a watermark, and the time-zone-free timestamp conversions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyed_analytics.functions.dates import instant_as_wall_clock, wall_clock_as_instant
from keyed_analytics.plans import topic_jobs as t
from keyed_analytics.plans.inputs import TOPIC_SCHEMA
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.topics import append_to_topic, stream_table, stream_topic
from keyed_analytics.streaming.stateful import windowed_counts_stream
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder_fixture", ["odd", "medium"])
def test_arrivals_per_hour_match_duckdb(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = t.stream_arrivals_per_hour(spark, folder)
    assert df.columns == ["shard_id", "window_start", "window_end", "record_count"]
    assert_same_rows(df, folder, t.STREAM_ARRIVALS_PER_HOUR_SQL)


def test_arrivals_are_counted_in_any_order_of_files(spark, monkeypatch):
    # Made-up records over three years, newest first, with one file in each micro-batch.
    folder = new_run_dir(spark, "arrivals-test")
    for seq, year in enumerate((2022, 2020, 2021, 2020)):
        record = [("i", "n", "m", "0", seq, dt.datetime(year, 8, 10, 9, 5 + seq))]
        append_to_topic(spark.createDataFrame(record, TOPIC_SCHEMA).coalesce(1), f"{folder}/topic_records.parquet")
    monkeypatch.setattr(t, "_stream", lambda spark, folder: stream_table(spark, folder, "topic_records", TOPIC_SCHEMA, 1))
    found = {r["window_start"]: r["record_count"] for r in t.stream_arrivals_per_hour(spark, folder).collect()}
    assert found == {dt.datetime(year, 8, 10, 9): n for year, n in ((2020, 2), (2021, 1), (2022, 1))}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_wall_clock_round_trip_in_any_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        values = [dt.datetime(2020, 3, 8, 2, 30, 0, 123456), dt.datetime(2020, 11, 1, 1, 30), dt.datetime(1969, 12, 31)]
        df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
        rows = df.select("ts", F.unix_micros(wall_clock_as_instant(F.col("ts"))).alias("m"),
                         instant_as_wall_clock(wall_clock_as_instant(F.col("ts"))).alias("back")).collect()
        for r in rows:
            assert r["back"] == r["ts"]
            assert r["m"] == (r["ts"] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_records_behind_the_watermark_are_not_counted(spark):
    # Arrival times below are made up for the test: the second file brings one record
    # inside the allowed lateness and one far behind it.
    root = new_run_dir(spark, "watermark-test")
    schema = TOPIC_SCHEMA

    def batch(rows):
        # One file per batch, so each file is exactly one micro-batch.
        return spark.createDataFrame([("i", "n", "m", "0", seq, ts) for seq, ts in rows], schema).coalesce(1)

    append_to_topic(batch([(1, dt.datetime(2020, 8, 10, 9, 5)), (2, dt.datetime(2020, 8, 10, 23, 59))]),
                    f"{root}/topic")
    stream = stream_topic(spark, f"{root}/topic", schema, max_files_per_trigger=1)
    first = windowed_counts_stream(stream, "system_time", "shard_id", "1 hour", "2 hours", f"{root}/store",
                                   f"{root}/checkpoint")
    assert first.count() == 2
    append_to_topic(batch([(3, dt.datetime(2020, 8, 10, 22, 30)), (4, dt.datetime(2020, 8, 10, 9, 50))]),
                    f"{root}/topic")
    stream = stream_topic(spark, f"{root}/topic", schema, max_files_per_trigger=1)
    after = windowed_counts_stream(stream, "system_time", "shard_id", "1 hour", "2 hours", f"{root}/store",
                                   f"{root}/checkpoint")
    counts = {r["window_start"].hour: r["record_count"] for r in after.collect()}
    assert counts == {9: 1, 22: 1, 23: 1}
