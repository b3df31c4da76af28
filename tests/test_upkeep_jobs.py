"""Compaction and erasure, compared with their SQL statements and by what the stores hold afterwards."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from keyed_analytics.operators.merge import READING_KEY
from keyed_analytics.plans import upkeep_jobs as u
from keyed_analytics.plans.inputs import CHANGES_SCHEMA, READINGS_SCHEMA, TOPIC_SCHEMA
from keyed_analytics.session import new_run_dir
from tests.conftest import assert_same_rows, normalized

CASES = [
    ("table_compaction", u.table_compaction, u.TABLE_COMPACTION_SQL, ["salt", "data_date", "mp_id", "energy_kwh", "seq", "rows_merged"]),
    ("meter_erasure_job", u.meter_erasure_job, u.METER_ERASURE_JOB_SQL,
     ["mp_id", "table_rows", "change_rows", "hash_fields", "list_items", "topic_rows"]),
]
T0 = dt.datetime(2020, 8, 1)


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["odd", "medium"])
def test_job_matches_duckdb(spark, request, folder_fixture, name, job, sql, columns):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    assert df.columns == columns
    assert_same_rows(df, folder, sql)


def test_readers_see_the_same_before_and_after_compaction(spark, monkeypatch):
    day = "2020-08-01"
    readings = spark.createDataFrame([(1, day, 7, 1.0, T0), (1, day, 7, 1.0, T0), (1, day, 8, None, T0), (1, day, 8, 2.0, T0), (2, day, 9, 3.0, None),
                                      (1, None, 7, 5.0, T0)], READINGS_SCHEMA)
    changes = spark.createDataFrame([(1, day, 7, None, 20, T0, "x"), (1, day, 7, 9.0, 10, T0 + dt.timedelta(days=3), "x"),
                                     (3, day, 1, 4.0, 5, T0, None)], CHANGES_SCHEMA)
    root = new_run_dir(spark, "compaction-test")
    store = u.store_with_deltas(spark, readings, changes, root)
    assert [kind for _, kind, _ in store.commits(spark)] == ["delta"] * 3
    assert spark.read.parquet(f"{root}/quarantine").count() == 1

    def values():
        return normalized(store.read(spark).select(*READING_KEY, "energy_kwh", "seq").collect())

    before = values()
    with monkeypatch.context() as stopped:  # after writing the new base, before committing it
        stopped.setattr(type(store), "commit_many", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            u.compact_readings(spark, store, 3)
    assert values() == before
    for _ in range(2):  # the second time it is already committed
        assert normalized(u.compact_readings(spark, store, 3).collect()) == normalized(
            [(1, day, 7, None, 20, 3), (1, day, 8, 2.0, None, 1), (2, day, 9, 3.0, None, 0), (3, day, 1, 4.0, 5, 0)])
    assert values() == before
    assert {r["rows_merged"] for r in u.compact_readings(spark, store, 4).collect()} == {0}
    assert values() == before


def test_erasure_leaves_nothing_of_the_meters_and_all_else(spark):
    # Stores made up for the test; 5 and -6 are to be erased.
    rows = {
        "table": ([(1, "2020-08-01", m, 1.0, T0) for m in (5, 5, 55)], READINGS_SCHEMA),
        "change": ([(1, None, m, 1.0, 1, T0, None) for m in (5, 56)], CHANGES_SCHEMA),
        "hash": ([(d, k, "f", None, 1) for d, k in ((0, "meter:5"), (2, "meter:5"), (2, "meter:05"), (2, "5"), (2, "meter:"))],
                 "db int, key string, field string, value string, seq long"),
        "list": ([(1, "20200810", 1, "5"), (1, "20200810", 2, "-6"), (1, "20200810", 3, " 7"), (1, "20200810", 4, "9223372036854775808"),
                  (1, "20200810", 5, None), (3, "queue", 6, "5"), (3, "queue", 7, "8")], "db int, key string, seq long, value string"),
        "topic": ([(str(i), None, m, "0", i, T0) for i, m in enumerate(
            ['{"mp_id": 5}', '{"mp_id": "5"}', '{"mp_id": 5} {}', None, '{"a": {"mp_id": 5}}', '{"mp_id":-6,"x":1}', '{"mp_id": 5.0}'])], TOPIC_SCHEMA),
    }
    stores = {name: spark.createDataFrame(data, schema) for name, (data, schema) in rows.items()}
    root = new_run_dir(spark, "erasure-test")
    found = u.erase_meters(spark, stores, f"{root}/1")
    assert sorted(map(tuple, found.collect())) == [(-6, 0, 0, 0, 1, 1), (5, 2, 1, 2, 2, 1)]
    left = u.open_stores(spark, f"{root}/1")
    gone = {"table": [0, 1], "change": [0], "hash": [0, 1], "list": [0, 1, 5], "topic": [0, 5]}
    for name, (data, _) in rows.items():
        assert left[name].columns == stores[name].columns
        assert normalized(left[name].collect()) == normalized([r for i, r in enumerate(data) if i not in gone[name]])
    assert u.erase_meters(spark, left, f"{root}/2").count() == 0


def test_the_job_keeps_no_older_copy_of_erased_meters(spark, odd, monkeypatch):
    made = []
    monkeypatch.setattr(u, "new_run_dir", lambda session, name: made.append(new_run_dir(session, name)) or made[-1])
    assert u.meter_erasure_job(spark, odd).count() > 0
    before = made[0].removeprefix("file:") + "/before"
    assert sorted(os.listdir(before)) == sorted(u.OWNERS)
    assert all(spark.read.parquet(f"file:{before}/{name}").isEmpty() for name in u.OWNERS)
    assert not [f for _, _, files in os.walk(f"{before}/table") for f in files if "salt=" in f]
