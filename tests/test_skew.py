"""One key holding a third of all rows: results stay whole and do not depend on partitioning.

The rows here are made up for the test: a hot meter, a hot list and a hot string key each
hold about a third of their input.
"""

from __future__ import annotations

import random

import pytest

from keyed_analytics.operators.collections import list_store, materialize_lists, string_store
from keyed_analytics.operators.merge import upsert_readings
from keyed_analytics.operators.salting import keys_under_many_salts
from tests.conftest import normalized

READINGS = "salt bigint, data_date string, mp_id bigint, energy_kwh double, updated_at timestamp_ntz"
CHANGES = ("salt bigint, data_date string, mp_id bigint, energy_kwh double, seq bigint, "
           "changed_at timestamp_ntz, source string")


@pytest.fixture(scope="module")
def skewed(spark):
    import datetime as dt
    rng = random.Random(3)
    t0 = dt.datetime(2020, 8, 1)
    old = [(rng.randrange(60), f"2020-08-0{1 + i % 9}", 1000 + rng.randrange(50), rng.random(),
            t0 + dt.timedelta(minutes=rng.randrange(9999))) for i in range(3000)]
    old += [(7, "2020-08-06", 42, rng.random(), t0 + dt.timedelta(minutes=rng.randrange(99)))
            for _ in range(1500)]
    changes = [(rng.randrange(60), f"2020-08-0{1 + i % 9}", 1000 + rng.randrange(50),
                None if i % 17 == 0 else rng.random(), i, t0, "gateway") for i in range(3000)]
    changes += [(7, "2020-08-06", 42, rng.random(), 10_000 + i, t0, "gateway") for i in range(1500)]
    return (spark.createDataFrame(old, READINGS), spark.createDataFrame(changes, CHANGES))


def brute_force_upsert(old, changes):
    latest = {}
    for s, d, m, e, seq, *_ in changes:
        key = (s, d, m)
        if key not in latest or seq > latest[key][1]:
            latest[key] = (e, seq)
    kept = {}
    for s, d, m, e, u in old:
        key = (s, d, m)
        if key in latest:
            continue
        rank = (u, -1 if e is None else 0, e or 0.0)
        if key not in kept or rank > kept[key][0]:
            kept[key] = (rank, e)
    return [(*k, e, seq) for k, (e, seq) in latest.items()] + [(*k, e, None) for k, (_, e) in kept.items()]


def test_upsert_with_a_hot_key_matches_brute_force_at_any_partitioning(spark, skewed):
    old, changes = skewed
    expected = normalized(brute_force_upsert([tuple(r) for r in old.collect()], [tuple(r) for r in changes.collect()]))
    for parts in (1, 3, 11):
        merged, _ = upsert_readings(old.repartition(parts), changes.repartition(parts))
        assert normalized(merged.collect()) == expected


def test_hot_list_positions_and_arrays(spark):
    rng = random.Random(5)
    seqs = rng.sample(range(1_000_000), 6000)
    rows = [(1, "20200806" if i % 3 == 0 else f"queue:{i % 40}", f"v{i % 7}", s) for i, s in enumerate(seqs)]
    ops = spark.createDataFrame(rows, "db int, key string, value string, seq bigint").repartition(9)
    expected = {}
    for db, key, value, seq in sorted(rows, key=lambda r: (r[1], r[3])):
        expected.setdefault((db, key), []).append(value)
    positions = list_store(ops).collect()
    got = {}
    for r in sorted(positions, key=lambda r: (r["key"], r["item_no"])):
        got.setdefault((r["db"], r["key"]), []).append(r["value"])
        assert r["item_no"] == len(got[(r["db"], r["key"])])
    assert got == expected
    arrays = {(r["db"], r["key"]): r["items"] for r in materialize_lists(ops).collect()}
    assert arrays == expected


def test_hot_string_key_latest_write(spark):
    rows = [(0, "name", f"v{i}", i) for i in range(3000)] + [(0, f"user:{i}", "x", i) for i in range(6000)]
    ops = spark.createDataFrame(rows, "db int, key string, value string, seq bigint").repartition(7)
    store = {r["key"]: r["value"] for r in string_store(ops).collect()}
    assert store["name"] == "v2999" and len(store) == 6001


def test_hot_key_under_many_salts(spark, skewed):
    old, _ = skewed
    stale = spark.createDataFrame([(s % 4, "2020-08-06", 42, 1.0, None) for s in range(2000)], READINGS)
    rows = {(r["data_date"], r["mp_id"]): r["salts"] for r in keys_under_many_salts(old.unionByName(stale)).collect()}
    assert rows[("2020-08-06", 42)] == [0, 1, 2, 3, 7]
