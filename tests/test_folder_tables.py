"""Stream jobs over tables stored as folders of part files, repeated commits, and exact text shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyed_analytics.functions.dates import is_valid_day
from keyed_analytics.functions.patterns import glob_match
from keyed_analytics.functions.text import strict_int
from keyed_analytics.operators.payloads import parse_reading_payloads
from keyed_analytics.operators.sketches import distinct_estimate
from keyed_analytics.plans import meter_jobs, topic_jobs
from keyed_analytics.sources.versions import DeltaStore
from keyed_analytics.streaming.stateful import commit_batch
from tests.conftest import normalized


@pytest.fixture(scope="module")
def parts(spark, small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parts")
    for name in ("topic_records", "meter_day_changes", "meter_days"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    topic_jobs.stream_read, topic_jobs.stream_record_sink, topic_jobs.stream_first_field, topic_jobs.stream_select_column,
    topic_jobs.stream_dedup_redelivered, topic_jobs.stream_running_count, topic_jobs.stream_kv_latest,
    topic_jobs.stream_msg_validation, topic_jobs.approx_topic_distinct_ids, topic_jobs.stream_arrivals_per_hour,
    meter_jobs.stream_changes_to_table])
def test_stream_jobs_read_one_file_and_part_files_alike(spark, small, parts, job, monkeypatch):
    expected = normalized(tuple(r) for r in job(spark, small).collect())
    monkeypatch.setattr("keyed_analytics.sources.topics.stream_table.__defaults__", (1,))  # one file in each batch
    assert expected and normalized(tuple(r) for r in job(spark, parts).collect()) == expected


def test_counts_of_a_folder_stored_topic_cover_every_record(spark, parts):
    total = spark.read.parquet(f"{parts}/topic_records.parquet").count()
    assert topic_jobs.stream_batch_count(spark, parts).agg(F.sum("row_count")).first()[0] == total


def test_a_repeated_compaction_leaves_the_store_as_it_is(spark, tmp_path):
    store = DeltaStore(str(tmp_path / "store"), ["k"], ["v"])
    rows = lambda *pairs: spark.createDataFrame(pairs, "k int, v int")
    for version, batch in enumerate([rows((1, 1)), rows((2, 1)), rows((1, 5))]):
        commit_batch(store, batch, version, compact_every=2)
    commit_batch(store, rows((1, 5)), 2, compact_every=2)
    assert sorted(map(tuple, store.read(spark).collect())) == [(1, 5), (2, 1)]


def test_a_second_night_merges_the_next_feed(spark, small, tmp_path):
    old, changes = (spark.read.parquet(f"{small}/{n}.parquet") for n in ("meter_days", "meter_day_changes"))
    middle = changes.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    once = meter_jobs.merge_changes_job(spark, old, changes, str(tmp_path / "once"))
    early, late = changes.where(F.col("seq") <= middle), changes.where(F.col("seq") > middle)
    meter_jobs.merge_changes_job(spark, old, early, str(tmp_path / "nights"))
    for _ in range(2):
        twice = meter_jobs.merge_changes_job(spark, old, late, str(tmp_path / "nights"), night=2)
        assert normalized(map(tuple, twice.collect())) == normalized(map(tuple, once.collect()))


def test_a_final_line_break_is_not_part_of_a_day_or_number(spark):
    row = spark.createDataFrame([("2020-08-06\n", "2020-08-06", "34\n", "34")], "a string, b string, c string, d string").select(
        is_valid_day(F.col("a")), is_valid_day(F.col("b")), strict_int(F.col("c")), strict_int(F.col("d"))).first()
    assert tuple(row) == (False, True, None, 34)


def test_only_one_json_object_is_a_payload(spark):
    # Payloads made up for the test, some deliberately broken.
    good = '{"mp_id": 1, "kwh": 2.5, "event_time": "2020-08-06T01:02:03"}'
    bad = [good.replace('"', "'"), good + " x", good + good, f"{good},{good}", good.replace(":03", ":60"), good.replace(':03"', ':03\\n"')]
    rows = spark.createDataFrame([(i, "r", m) for i, m in enumerate([good, *bad])], "record_seq int, id string, msg string")
    kept, rejected = parse_reading_payloads(rows)
    assert [r["record_seq"] for r in kept.collect()] == [0] and rejected.count() == len(bad)


def test_reversed_ranges_and_empty_keys(spark):
    rows = spark.createDataFrame([("", 0), ("b", 0), ("-", 0)], "k string, db int")
    assert [r["k"] for r in rows.where(glob_match(F.col("k"), "[z-a]")).collect()] == ["b"]
    assert distinct_estimate(rows, "db", "k", "n").first()["n"] == pytest.approx(3)
