"""The versioned base-plus-deltas store: reads as of a version, compaction, re-commits."""

from __future__ import annotations

import pytest

from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.versions import DeltaStore

SCHEMA = "k string, v string, seq bigint"


def _rows(df):
    return sorted(tuple(r) for r in df.select("k", "v", "seq").collect())


def test_versions_read_as_of_and_latest(spark):
    store = DeltaStore(new_run_dir(spark, "store-test"), ["k"], ["seq"])
    assert store.last_version(spark) is None
    with pytest.raises(ValueError):
        store.read(spark)
    store.write_base(spark.createDataFrame([("a", "1", 1), ("b", "1", 1)], SCHEMA), 0)
    store.write_delta(spark.createDataFrame([("a", "2", 5), ("a", "3", 4), ("c", "1", 2)], SCHEMA), 1)
    store.write_delta(spark.createDataFrame([("b", None, 7), ("a", "0", 3)], SCHEMA), 2)
    assert _rows(store.read(spark, 0)) == [("a", "1", 1), ("b", "1", 1)]
    assert _rows(store.read(spark, 1)) == [("a", "2", 5), ("b", "1", 1), ("c", "1", 2)]
    assert _rows(store.read(spark)) == [("a", "2", 5), ("b", None, 7), ("c", "1", 2)]
    assert [kind for _, kind, _ in store.commits(spark)] == ["base", "delta", "delta"]


def test_compaction_and_recommit_change_nothing(spark):
    store = DeltaStore(new_run_dir(spark, "store-compact"), ["k"], ["seq"])
    store.write_delta(spark.createDataFrame([("a", "1", 1), ("b", "2", 2)], SCHEMA), 1)
    store.write_delta(spark.createDataFrame([("a", "3", 3)], SCHEMA), 2)
    before = _rows(store.read(spark))
    store.write_delta(spark.createDataFrame([("a", "3", 3)], SCHEMA), 2)
    assert _rows(store.read(spark)) == before
    store.compact(spark, 3)
    assert store.commits(spark)[-1][1] == "base"
    assert _rows(store.read(spark)) == before
    assert _rows(store.read(spark, 1)) == [("a", "1", 1), ("b", "2", 2)]


def test_grouped_commits_become_visible_together(spark):
    root = new_run_dir(spark, "store-group")
    store = DeltaStore(root, ["k"], ["seq"])
    for version, rows in ((1, [("a", "1", 1)]), (2, [("a", "2", 2)])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/raw-{version}")
    assert store.last_version(spark) is None
    store.commit_delta_paths(spark, [(1, f"{root}/raw-1"), (2, f"{root}/raw-2")])
    assert [v for v, _, _ in store.commits(spark)] == [1, 2]
    assert _rows(store.read(spark)) == [("a", "2", 2)]


def test_commit_log_folders_stay_bounded(spark, monkeypatch):
    from keyed_analytics.sources import versions
    monkeypatch.setattr(versions, "EPOCH_VERSIONS", 4)
    store = DeltaStore(new_run_dir(spark, "store-epochs"), ["k"], ["seq"])
    store.write_base(spark.createDataFrame([("a", "0", 0)], SCHEMA), 0)
    for v in range(1, 14):
        if v == 8:
            store.compact(spark, 8)
        else:
            store.write_delta(spark.createDataFrame([("a", str(v), v), (f"k{v}", "x", v)], SCHEMA), v)
    store.write_delta(spark.createDataFrame([("z", "late", 30)], SCHEMA), 30)
    assert store._last_epoch(spark) == 7
    assert store.last_version(spark) == 30
    needed = store._commits_for(spark, None)
    assert needed[0][:2] == (8, "base") and [v for v, _, _ in needed] == [8, 9, 10, 11, 12, 13, 30]
    assert [v for v, _, _ in store.commits(spark)] == list(range(0, 14)) + [30]
    latest = dict((k, (v, s)) for k, v, s in _rows(store.read(spark)))
    assert latest["a"] == ("13", 13) and latest["z"] == ("late", 30) and len(latest) == 14
    assert dict((k, v) for k, v, _ in _rows(store.read(spark, 5)))["a"] == "5"
