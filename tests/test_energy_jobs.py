"""Jobs on daily energy, compared with their SQL statements, and rules on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from keyed_analytics.operators.merge import upsert_readings
from keyed_analytics.operators.readings import (
    corrected_bills, day_of, filled_series, plausibility, reading_revisions, unmatched_readings, with_readings_around,
)
from keyed_analytics.plans import energy_jobs as e
from keyed_analytics.plans.inputs import CHANGES_SCHEMA, READINGS_SCHEMA
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.hashes import open_hashes
from tests.conftest import assert_same_rows, normalized

CASES = [
    ("meter_series_fill_job", e.meter_series_fill_job, e.METER_SERIES_FILL_JOB_SQL, ["mp_id", "day", "energy_kwh", "estimated"]),
    ("tariff_energy_job", e.tariff_energy_job, e.TARIFF_ENERGY_JOB_SQL, ["month", "tariff", "meter_count", "reading_count", "energy_kwh"]),
    ("table_feed_audit_job", e.table_feed_audit_job, e.TABLE_FEED_AUDIT_JOB_SQL,
     ["salt", "data_date", "mp_id", "finding", "expected_kwh", "stored_kwh", "seq"]),
    ("reading_revision_history", e.reading_revision_history, e.READING_REVISION_HISTORY_SQL,
     ["salt", "data_date", "mp_id", "revision", "energy_kwh", "seq", "changed_at", "source", "next_seq"]),
    ("meter_cache_refresh_job", e.meter_cache_refresh_job, e.METER_CACHE_REFRESH_JOB_SQL, ["mp_id", "last_seen", "last_kwh", "fw", "tariff", "phase"]),
    ("reading_plausibility_job", e.reading_plausibility_job, e.READING_PLAUSIBILITY_JOB_SQL, ["mp_id", "day", "energy_kwh", "baseline_kwh", "verdict"]),
    ("bill_correction_job", e.bill_correction_job, e.BILL_CORRECTION_JOB_SQL, ["mp_id", "month", "billed_kwh", "current_kwh", "days_changed"]),
]
T0 = dt.datetime(2020, 8, 1)
NAN = float("nan")


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["odd", "medium"])
def test_job_matches_duckdb(spark, request, folder_fixture, name, job, sql, columns):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    assert df.columns == columns
    assert_same_rows(df, folder, sql)


def test_days_in_two_notations(spark):
    texts = ["2020-08-06", "2020/08/06", "2020-08-06 13:05:09", "2020/08/06x", "2020-08/06", "2020-02-30", "2020/02/29", "20200806", "", None, " 2020-08-06"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(day_of(F.col("t")))
    day = dt.date(2020, 8, 6)
    assert [r[0] for r in df.collect()] == [day, day, day, day, None, None, dt.date(2020, 2, 29), None, None, None, None]


def test_gaps_of_any_length_are_filled(spark):
    rng = random.Random(1)
    first = dt.date(2018, 11, 3)
    known = {(m, first + dt.timedelta(days=d)): rng.choice([-5.0, 0.0, 1e9, 7.25]) for m in range(4) for d in rng.sample(range(1600), 1 + 12 * m)}
    rows = [(m, day, kwh) for (m, day), kwh in known.items()] + [(1, dt.date(2030, 1, 1), None), (9, first, None)]
    found = {(r["mp_id"], r["day"]): (r["energy_kwh"], r["estimated"]) for r in
             filled_series(spark.createDataFrame(rows, "mp_id long, day date, energy_kwh double")).collect()}
    expected = {}
    for meter in range(4):
        days = sorted(day for m, day in known if m == meter)
        for a, b in zip(days, [*days[1:], days[-1] + dt.timedelta(days=1)]):
            for i in range((b - a).days):
                low = known[meter, a]
                value = low + (known.get((meter, b), 0) - low) * i / (b - a).days if i else low
                expected[meter, a + dt.timedelta(days=i)] = (pytest.approx(value), i > 0)
    assert found == expected


def changes_of(spark, rows):
    return spark.createDataFrame([(1, "2020-08-06", meter, kwh, seq, T0, None) for meter, kwh, seq in rows], CHANGES_SCHEMA)


@pytest.mark.parametrize("most_at_once", [3, 1000])
def test_revisions_of_large_keys(spark, most_at_once):
    rng = random.Random(2)
    seqs = rng.sample(range(5000), 400)
    rows = [(i % 7 % 3, rng.choice([None, 1.0, 2.0, NAN]), seq) for i, seq in enumerate(seqs)]
    found = reading_revisions(changes_of(spark, rows + rows[:50]).repartition(5), most_at_once).collect()
    same = lambda a, b: repr(a) == repr(b)
    expected = []
    for meter in range(3):
        history = sorted((seq, kwh) for m, kwh, seq in rows if m == meter)
        revised = [h for before, h in zip([(0, "none"), *history], history) if not same(before[1], h[1])]
        expected += [(meter, n, repr(kwh), seq, after) for n, ((seq, kwh), after) in
                     enumerate(zip(revised, [*(s for s, _ in revised[1:]), None]), start=1)]
    assert sorted((r["mp_id"], r["revision"], repr(r["energy_kwh"]), r["seq"], r["next_seq"]) for r in found) == sorted(expected)


def test_a_merged_feed_leaves_nothing_to_find(spark, odd):
    stored = spark.read.schema(READINGS_SCHEMA).parquet(f"{odd}/meter_days.parquet")
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{odd}/meter_day_changes.parquet").unionByName(changes_of(spark, [(1, NAN, 1), (2, None, 2)]))
    assert unmatched_readings(stored, changes).count() > 0
    merged = upsert_readings(stored, changes)[0].withColumn("updated_at", F.lit(T0).cast("timestamp_ntz"))
    assert unmatched_readings(merged, changes).count() == 0


def test_refreshing_the_cache_again_changes_nothing(spark):
    root = new_run_dir(spark, "cache-test")
    old = [(2, "meter:1", "fw", "v1", 5), (2, "meter:1", "last_seen", "2099-01-01", 9), (2, "meter:7", "last_kwh", "x", 1), (0, "meter:1", "fw", "other", 3)]
    store = open_hashes(root)
    store.write_base(spark.createDataFrame(old, "db int, key string, field string, value string, seq long"), 1)
    day = dt.date(2020, 8, 1)
    readings = spark.createDataFrame([(1, day, 0.1), (1, day + dt.timedelta(days=1), None), (2, day, -1e-9)], "mp_id long, day date, energy_kwh double")
    once = e.refresh_meter_cache(spark, readings, root).collect()
    held, version = normalized(store.read(spark).collect()), store.last_version(spark)
    assert normalized(e.refresh_meter_cache(spark, readings, root).collect()) == normalized(once)
    assert normalized(store.read(spark).collect()) == held and store.last_version(spark) == version
    assert sorted(map(tuple, once)) == [(1, "2020-08-01", 0.1, "v1", None, None), (2, "2020-08-01", -1e-9, None, None, None)]
    assert {("meter:7", "x"), ("meter:1", "other")} <= {(r["key"], r["value"]) for r in store.read(spark).collect()}


def test_baselines_span_calendar_days(spark):
    rng = random.Random(4)
    day = lambda n: T0.date() + dt.timedelta(days=n)
    known = {n: rng.choice([-3.0, 0.0, 1.0, 2.0, 5000.0]) for n in rng.sample(range(200), 90)}
    rows = [(1, day(n), kwh) for n, kwh in known.items()] + [(1, day(300), None), (2, day(0), 9e9)]
    found = {(r["mp_id"], r["day"]): (r["baseline_kwh"], r["verdict"]) for r in
             plausibility(spark.createDataFrame(rows, "mp_id long, day date, energy_kwh double")).collect()}
    expected = {(2, day(0)): (None, "plausible")}
    for n, kwh in known.items():
        earlier = [known[m] for m in range(n - 28, n) if m in known]
        median = statistics.median(earlier) if earlier else None
        too_high = median is not None and median > 0 and kwh > 100 * median
        expected[1, day(n)] = (median, "negative" if kwh < 0 else "too high" if too_high else "plausible")
    assert found == expected


def test_bills_change_only_with_later_values(spark):
    day, billing = dt.date(2020, 12, 31), dt.datetime(2021, 1, 5)
    before, late = billing - dt.timedelta(microseconds=1), billing
    rows = [(1, 5.0, 1, before), (1, 6.0, 2, late),       # corrected at the moment of billing
            (2, 5.0, 1, before), (2, 5.0, 2, late),       # set again to the same value
            (3, NAN, 1, before), (3, NAN, 2, late), (4, None, 7, late),
            (5, 1.0, 9, before), (5, 2.0, 3, late),       # the later clock has the lower seq
            (6, 4.0, 1, before), (6, None, 2, late), (7, 4.0, 1, late)]
    changes = spark.createDataFrame([(m, day, *r) for m, *r in rows], "mp_id long, day date, energy_kwh double, seq long, changed_at timestamp_ntz")
    assert sorted(map(tuple, corrected_bills(changes).collect())) == [
        (1, "2020-12", 5.0, 6.0, 1), (6, "2020-12", 4.0, None, 1), (7, "2020-12", None, 4.0, 1)]


def test_readings_around_events_by_brute_force(spark):
    rng = random.Random(6)
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    readings = {(rng.randrange(3), rng.randrange(0, 900, 3)): float(i) for i in range(60)}
    events = [(i, rng.randrange(4), rng.randrange(900)) for i in range(200)]
    found = with_readings_around(
        spark.createDataFrame([(i, m, at(h)) for i, m, h in events], "id long, mp_id long, event_time timestamp_ntz"),
        spark.createDataFrame([(m, at(h), kwh) for (m, h), kwh in readings.items()], "mp_id long, event_time timestamp_ntz, kwh double"))
    expected = []
    for i, meter, hour in events:
        hours = sorted(h for m, h in readings if m == meter)
        around = (max((h for h in hours if h <= hour), default=None), min((h for h in hours if h > hour), default=None))
        expected.append((i, meter, at(hour), *(v for h in around for v in ((None, None) if h is None else (at(h), readings[meter, h])))))
    assert sorted(map(tuple, found.collect())) == expected
