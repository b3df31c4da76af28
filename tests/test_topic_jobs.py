"""Topic producer and stream consumer jobs, compared with DuckDB or checked by their laws."""

from __future__ import annotations

import pytest

from keyed_analytics.plans import topic_jobs as t
from keyed_analytics.plans.inputs import TOPIC_SCHEMA
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.topics import append_to_topic, stream_topic
from tests.conftest import assert_same_rows, duckdb_rows

TOPIC_COLUMNS = ["id", "name", "msg", "shard_id", "record_seq", "system_time"]

CASES = [
    ("topic_produce_job", t.topic_produce_job, t.TOPIC_PRODUCE_JOB_SQL, ["id", "name"]),
    ("topic_write", t.topic_write, t.TOPIC_WRITE_SQL, TOPIC_COLUMNS),
    ("stream_read", t.stream_read, t.STREAM_READ_SQL, TOPIC_COLUMNS),
    ("stream_record_sink", t.stream_record_sink, t.STREAM_RECORD_SINK_SQL, ["record_seq", "id", "msg"]),
    ("stream_first_field", t.stream_first_field, t.STREAM_FIRST_FIELD_SQL, ["value"]),
    ("stream_select_column", t.stream_select_column, t.STREAM_SELECT_COLUMN_SQL, ["msg"]),
    ("stream_resume", t.stream_resume, t.STREAM_RESUME_SQL, TOPIC_COLUMNS),
    ("stream_dedup_redelivered", t.stream_dedup_redelivered, t.STREAM_DEDUP_REDELIVERED_SQL, TOPIC_COLUMNS),
    ("stream_running_count", t.stream_running_count, t.STREAM_RUNNING_COUNT_SQL, ["name", "row_count"]),
    ("stream_kv_latest", t.stream_kv_latest, t.STREAM_KV_LATEST_SQL, ["db", "key", "value"]),
    ("stream_msg_validation", t.stream_msg_validation, t.STREAM_MSG_VALIDATION_SQL,
     ["record_seq", "id", "mp_id", "kwh", "event_time"]),
    ("topic_readings_to_table_job", t.topic_readings_to_table_job, t.TOPIC_READINGS_TO_TABLE_JOB_SQL,
     ["salt", "data_date", "mp_id", "energy_kwh", "reading_count"]),
    ("live_alarm_job", t.live_alarm_job, t.LIVE_ALARM_JOB_SQL,
     ["id", "mp_id", "code", "alarm_text", "fw", "tariff", "phase"]),
    ("alarm_reading_context_job", t.alarm_reading_context_job, t.ALARM_READING_CONTEXT_JOB_SQL,
     ["id", "mp_id", "code", "event_time", "before_time", "before_kwh", "after_time", "after_kwh"]),
    ("silent_meter_job", t.silent_meter_job, t.SILENT_METER_JOB_SQL, ["mp_id", "silent_from", "silent_to"]),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("folder_fixture", ["odd", "medium"])
def test_job_matches_duckdb(spark, request, folder_fixture, name, job, sql, columns):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    assert df.columns == columns
    assert_same_rows(df, folder, sql)


@pytest.mark.parametrize("job", [t.stream_batch_count, t.topic_consume_count_job])
def test_batch_counts_sum_to_records(spark, odd, job):
    rows = job(spark, odd).collect()
    _, [(total,)] = duckdb_rows(odd, "SELECT count(*) FROM topic_records")
    assert len({r["batch_id"] for r in rows}) == len(rows)
    assert sum(r["row_count"] for r in rows) == total


def test_restarted_subscription_counts_only_new_records(spark, odd):
    root = new_run_dir(spark, "restart-test")
    topic = f"{root}/topic"
    records = spark.read.parquet(f"{odd}/topic_records.parquet")
    early = records.where("system_time < TIMESTAMP_NTZ '2020-08-01 00:00:00'")
    append_to_topic(early, topic)
    first = t.consume_and_count(spark, stream_topic(spark, topic, TOPIC_SCHEMA, max_files_per_trigger=1), root, "s")
    first_total = sum(r["row_count"] for r in first.collect())
    append_to_topic(records.exceptAll(early), topic)
    both = t.consume_and_count(spark, stream_topic(spark, topic, TOPIC_SCHEMA, max_files_per_trigger=1), root, "s")
    assert first_total == early.count()
    assert sum(r["row_count"] for r in both.collect()) == records.count()
    fresh = t.consume_and_count(spark, stream_topic(spark, topic, TOPIC_SCHEMA), root, "another")
    assert sum(r["row_count"] for r in fresh.collect()) == records.count()


def test_missing_column_fails_when_declared(spark, odd):
    with pytest.raises(Exception):
        t.stream_select_column(spark, odd, column="no_such_column")


def test_distinct_ids_estimate_within_bounds(spark, medium):
    _, exact = duckdb_rows(medium, "SELECT shard_id, count(DISTINCT id) FROM topic_records GROUP BY shard_id")
    got = {r["shard_id"]: r["ids_estimate"] for r in t.approx_topic_distinct_ids(spark, medium).collect()}
    assert set(got) == {s for s, _ in exact}
    for shard, n in exact:
        assert got[shard] == n if n <= 100 else abs(got[shard] - n) <= 0.05 * n


def test_daily_energy_is_corrected_by_earlier_copies_in_any_batches(spark):
    # Readings made up for the test: copies of a record with other values, in every order of arrival.
    reading = lambda kwh, day, mp_id=1: f'{{"mp_id":{mp_id},"kwh":{kwh},"event_time":"2020-08-{day:02d}T10:00:00"}}'
    sent = [("a", reading(5, 1), 10), ("a", reading(2, 2), 3), ("b", reading(1, 1), 4), ("b", reading(1, 1), 9), ("c", "broken", 5), ("c", reading(7, 1), 6)]
    for runs in ([[0, 1, 2, 3, 4, 5]], [[5, 4, 0], [3, 1, 2]]):
        root = new_run_dir(spark, "topic-energy-test")
        for run in runs:
            append_to_topic(spark.createDataFrame([(sent[i][0], None, sent[i][1], "0", sent[i][2], None) for i in run], TOPIC_SCHEMA), f"{root}/topic")
            table = t.keep_topic_energy(spark, stream_topic(spark, f"{root}/topic", TOPIC_SCHEMA), root)
        again = t.keep_topic_energy(spark, stream_topic(spark, f"{root}/topic", TOPIC_SCHEMA), root)
        expected = [("2020-08-01", 1, 8.0, 2), ("2020-08-02", 1, 2.0, 1)]
        for rows in (table, again):
            assert sorted(tuple(r)[1:] for r in rows.collect()) == expected
        assert [r["reason"] for r in spark.read.parquet(f"{root}/quarantine/*").collect()] == ["not_json_object"]
