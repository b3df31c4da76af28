"""Operator properties: distributed positions, merge laws, restarts, estimates and plans."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keyed_analytics.operators.merge import (
    changes_for_merge, latest_by_key, merge_readings, stored_readings_for_merge, upsert_readings,
)
from keyed_analytics.operators.positions import number_within_groups
from keyed_analytics.plans import meter_jobs as m
from keyed_analytics.plans.inputs import CHANGES_SCHEMA, READINGS_SCHEMA
from keyed_analytics.session import new_run_dir
from tests.conftest import assert_same_rows, duckdb_rows, normalized


def test_positions_match_row_number_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [(1, "hot", s) for s in rng.sample(range(100_000), 3000)]
    rows += [(1, f"k{i % 37}", s) for i, s in enumerate(rng.sample(range(100_000), 800))]
    rows += [(2, "hot", s) for s in rng.sample(range(100_000), 50)]
    df = spark.createDataFrame(rows, "db int, key string, seq bigint").repartition(5)
    got = number_within_groups(df, ["db", "key"], "seq", partitions=7)
    expected = {}
    for db, key, seq in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        expected[(db, key, seq)] = expected.get(("n", db, key), 0) + 1
        expected[("n", db, key)] = expected[(db, key, seq)]
    for r in got.collect():
        assert r["position"] == expected[(r["db"], r["key"], r["seq"])]
    assert got.count() == len(rows)


def _readings(spark, folder):
    return spark.read.schema(READINGS_SCHEMA).parquet(f"{folder}/meter_days.parquet")


def _changes(spark, folder):
    return spark.read.schema(CHANGES_SCHEMA).parquet(f"{folder}/meter_day_changes.parquet")


def test_upsert_is_idempotent_and_batch_split_invariant(spark, odd):
    old, changes = _readings(spark, odd), _changes(spark, odd)
    once, _ = upsert_readings(old, changes)
    base = stored_readings_for_merge(old.where("data_date IS NOT NULL"))
    late_first = merge_readings(base, changes_for_merge(changes.where("seq % 3 != 0")))
    split = merge_readings(late_first, changes_for_merge(changes.where("seq % 3 = 0")))
    again = merge_readings(split, changes_for_merge(changes))
    cols = once.columns
    assert normalized(once.collect()) == normalized(split.select(*cols).collect())
    assert normalized(once.collect()) == normalized(again.select(*cols).collect())


def test_latest_by_key_keeps_null_values(spark):
    df = spark.createDataFrame([("a", "1", 1), ("a", None, 2), ("b", "x", 5), ("b", "x", 5)],
                               "key string, value string, seq bigint")
    got = sorted(tuple(r) for r in latest_by_key(df, ["key"], ["seq"]).collect())
    assert got == [("a", None, 2), ("b", "x", 5)]


def test_daily_rounds_equal_one_step_upsert_and_resume(spark, odd):
    root = new_run_dir(spark, "rounds-test")
    full = m.apply_daily_rounds(spark, _readings(spark, odd), _changes(spark, odd), root, compact_every=7)
    assert_same_rows(full, odd, m.TABLE_UPSERT_SQL)
    again = m.apply_daily_rounds(spark, _readings(spark, odd), _changes(spark, odd), root, compact_every=7)
    assert normalized(full.collect()) == normalized(again.collect())


def test_streamed_changes_equal_upsert(spark, odd):
    assert_same_rows(m.stream_changes_to_table(spark, odd), odd, m.TABLE_UPSERT_SQL)


def test_merge_job_rerun_after_stop_gives_same_table(spark, odd):
    root = new_run_dir(spark, "merge-restart")
    first = normalized(m.merge_changes_job(spark, _readings(spark, odd), _changes(spark, odd), root).collect())
    second = normalized(m.merge_changes_job(spark, _readings(spark, odd), _changes(spark, odd), root).collect())
    assert first == second
    bad = spark.read.parquet(f"{root}/quarantine/changes")
    assert set(r["reason"] for r in bad.select("reason").distinct().collect()) <= {"bad_date", "wrong_salt"}
    assert bad.count() > 0


def test_meters_per_day_estimate_within_bounds(spark, medium):
    _, exact = duckdb_rows(medium, "SELECT data_date, count(DISTINCT mp_id) FROM meter_day_changes GROUP BY 1")
    got = {r["data_date"]: r["meters_estimate"] for r in m.approx_meters_per_day(spark, medium).collect()}
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert got[day] == n if n <= 100 else abs(got[day] - n) <= 0.05 * n


def test_heavy_meters_bounds(spark, medium):
    _, counts = duckdb_rows(medium, "SELECT mp_id, count(*) FROM meter_day_changes GROUP BY 1")
    total = sum(c for _, c in counts)
    got = {r["mp_id"]: r["count_estimate"] for r in m.approx_heavy_meters(spark, medium).collect()}
    exact = dict(counts)
    for mp_id, c in counts:
        if c >= 0.01 * total:
            assert mp_id in got
    for mp_id, est in got.items():
        assert exact[mp_id] >= 0.005 * total
        assert abs(est - exact[mp_id]) <= 0.001 * total


def test_range_scan_plan_prunes_salts_and_pushes_dates(spark, small):
    df = m.meters_reported_on_day(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [salt" in plan and "INSET 0, 1, 10" in plan
    assert "PushedFilters: [IsNotNull(data_date), GreaterThanOrEqual(data_date,2020-08-06)" in plan


def test_batch_plans_have_no_python_udf(spark, small):
    for job in (m.table_upsert, m.resalt_readings, m.salt_mismatch_check, m.salt_migration):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stream_store_compaction_keeps_latest_values(spark, odd):
    from keyed_analytics.sources.topics import append_to_topic, stream_topic
    from keyed_analytics.sources.versions import DeltaStore
    from keyed_analytics.streaming.stateful import upsert_stream
    from keyed_analytics.plans.inputs import TOPIC_SCHEMA
    root = new_run_dir(spark, "compaction-test")
    records = spark.read.schema(TOPIC_SCHEMA).parquet(f"{odd}/topic_records.parquet")
    for shard in ("0", "1", "2", "3"):
        append_to_topic(records.where(F.col("shard_id") == shard), f"{root}/topic")
    store = DeltaStore(f"{root}/store", ["id"], ["record_seq"])
    upsert_stream(stream_topic(spark, f"{root}/topic", TOPIC_SCHEMA, max_files_per_trigger=1), store,
                  lambda b: b.select("id", "msg", "record_seq"), f"{root}/checkpoint", compact_every=2)
    kinds = [kind for _, kind, _ in store.commits(spark)]
    assert "base" in kinds and "delta" in kinds
    expected = latest_by_key(records.select("id", "msg", "record_seq"), ["id"], ["record_seq"])
    assert normalized(store.read(spark).select("id", "msg", "record_seq").collect()) == normalized(expected.collect())


def test_positions_continue_across_arrow_batches_and_null_keys(spark):
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        rng = random.Random(11)
        rows = [(1, "big", s) for s in rng.sample(range(10**6), 1500)]
        rows += [(1, None, s) for s in rng.sample(range(10**6), 450)]
        rows += [(1, f"k{i % 13}", s) for i, s in enumerate(rng.sample(range(10**6), 700))]
        df = spark.createDataFrame(rows, "db int, key string, seq bigint").repartition(4)
        got = number_within_groups(df, ["db", "key"], "seq", partitions=3).collect()
        expected = {}
        for db, key, seq in sorted(rows, key=lambda r: (r[0], r[1] or "", r[2])):
            expected[(db, key, seq)] = sum(1 for d, k, s in rows if d == db and k == key and s <= seq)
        assert len(got) == len(rows)
        for r in got:
            assert r["position"] == expected[(r["db"], r["key"], r["seq"])]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)


def test_worker_side_numbering_needs_only_pandas(tmp_path):
    import os
    import subprocess
    import sys

    from pyspark import cloudpickle

    from keyed_analytics.operators.positions import _number_sorted_batches
    (tmp_path / "fn.pkl").write_bytes(cloudpickle.dumps(_number_sorted_batches(["key"])))
    script = (
        "import pickle, sys, pandas as pd\n"
        "assert not any('keyed_analytics' in m for m in sys.modules)\n"
        "fn = pickle.load(open('fn.pkl', 'rb'))\n"
        "out = list(fn(iter([pd.DataFrame({'key': ['a', 'a']}), pd.DataFrame({'key': ['a', 'b']})])))\n"
        "print([list(o['_local_no']) for o in out])\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                          timeout=120)
    assert done.returncode == 0, done.stderr
    assert done.stdout.strip() == "[[1, 2], [3, 1]]"


def test_daily_rounds_resume_after_a_stop(spark, odd, monkeypatch):
    from keyed_analytics.sources.versions import DeltaStore
    root = new_run_dir(spark, "rounds-stop")
    calls = {"n": 0}
    real = DeltaStore.write_base

    def failing_write_base(self, df, version, reduced=True):
        if version > 0:
            calls["n"] += 1
            if calls["n"] == 2:
                raise RuntimeError("stopped for the test")
        return real(self, df, version, reduced)

    monkeypatch.setattr(DeltaStore, "write_base", failing_write_base)
    try:
        m.apply_daily_rounds(spark, _readings(spark, odd), _changes(spark, odd), root, compact_every=10)
        raise AssertionError("the run should have stopped")
    except RuntimeError:
        pass
    store = DeltaStore(f"{root}/table", [], [])
    stopped_at = store.last_version(spark)
    assert stopped_at is not None and 10 <= stopped_at < 20
    monkeypatch.setattr(DeltaStore, "write_base", real)
    resumed = m.apply_daily_rounds(spark, _readings(spark, odd), _changes(spark, odd), root, compact_every=10)
    assert_same_rows(resumed, odd, m.TABLE_UPSERT_SQL)


def test_merge_job_stopped_before_commit_reruns_to_same_table(spark, odd, monkeypatch):
    from keyed_analytics.sources.versions import DeltaStore
    root = new_run_dir(spark, "merge-stop")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(DeltaStore, "commit_many", stop)
    try:
        m.merge_changes_job(spark, _readings(spark, odd), _changes(spark, odd), root)
        raise AssertionError("the run should have stopped")
    except RuntimeError:
        pass
    monkeypatch.undo()
    assert DeltaStore(f"{root}/table", [], []).last_version(spark) is None
    rerun = m.merge_changes_job(spark, _readings(spark, odd), _changes(spark, odd), root)
    assert_same_rows(rerun, odd, m.METER_CHANGE_MERGE_JOB_SQL)


def test_batch_operators_run_without_python_rows(spark, odd):
    from keyed_analytics.operators import collections as c
    from keyed_analytics.operators import payloads, quality, records, salting, sketches
    from keyed_analytics.operators.ranges import rows_per_window, window_row_counts
    from keyed_analytics.plans.inputs import TOPIC_SCHEMA
    from keyed_analytics.plans.record_jobs import PERSON_SCHEMA
    readings, changes = _readings(spark, odd), _changes(spark, odd)
    kv = spark.read.parquet(f"{odd}/kv_ops.parquet")
    lists = spark.read.parquet(f"{odd}/list_ops.parquet")
    hashes = spark.read.parquet(f"{odd}/hash_ops.parquet")
    windows = spark.read.parquet(f"{odd}/scan_windows.parquet")
    lines = spark.read.parquet(f"{odd}/person_lines.parquet")
    topic = spark.read.schema(TOPIC_SCHEMA).parquet(f"{odd}/topic_records.parquet")
    good, _ = records.parse_delimited(lines, PERSON_SCHEMA, " ")
    frames = [
        upsert_readings(readings, changes)[0], salting.resalt(readings, 60), salting.salt_mismatches(readings, 60),
        salting.migrate_salts(readings, 60)[0], salting.keys_under_many_salts(readings),
        rows_per_window(readings, windows), window_row_counts(readings, windows), quality.invalid_dates(readings),
        good, records.entries_to_rows(records.rows_to_entries(good.drop("line_id"), "person", "name"), "person",
                                      PERSON_SCHEMA, "name"),
        payloads.parse_reading_payloads(topic)[0], c.string_store(kv), c.hash_store(hashes),
        c.materialize_lists(lists), c.materialize_hashes(hashes),
        c.match_patterns(c.existing_keys(kv, lists, hashes), [(1, 0, "string", "user:*")]),
        sketches.distinct_estimate(changes, "data_date", "mp_id", "n"), sketches.heavy_hitters(changes, "mp_id", 0.01),
        sketches.top_items(changes, "mp_id", 10),
    ]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "CartesianProduct" not in plan


def test_daily_rounds_apply_changes_without_time_last(spark, odd):
    changes = _changes(spark, odd)
    untimed = changes.where("seq % 50 = 0").withColumn("changed_at", F.lit(None).cast("timestamp_ntz"))
    mixed = changes.where("seq % 50 != 0").unionByName(untimed)
    rounds = m.apply_daily_rounds(spark, _readings(spark, odd), mixed, new_run_dir(spark, "rounds-untimed"))
    expected, _ = upsert_readings(_readings(spark, odd), changes)
    assert normalized(rounds.collect()) == normalized(expected.collect())
