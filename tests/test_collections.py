"""Collection operators on small written cases: writes, appends, reads and patterns.

The small logs written here are made up for the test; the batch laws run on the odd tables.
"""

from __future__ import annotations

from keyed_analytics.operators.collections import (
    append_to_lists, apply_hash_writes, apply_string_writes, hash_store, list_store, match_patterns, read_strings,
    string_store,
)

STRING_LOG = "db int, key string, value string, seq bigint"
HASH_LOG = "db int, key string, field string, value string, seq bigint"


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def test_string_writes_latest_seq_wins(spark):
    current = spark.createDataFrame([(0, "a", "1", 1), (0, "b", "2", 2)], STRING_LOG)
    writes = spark.createDataFrame([(0, "b", "4", 4), (0, "b", "3", 3)], STRING_LOG)
    after = apply_string_writes(current, writes)
    assert _rows(after, "key", "value") == [("a", "1"), ("b", "4")]
    assert _rows(apply_string_writes(after, writes), "key", "value") == [("a", "1"), ("b", "4")]


def test_string_read_is_per_database_and_exact(spark):
    log = spark.createDataFrame([(1, "name", "x", 1), (0, "Name", "y", 2), (0, "age", None, 3)], STRING_LOG)
    assert _rows(read_strings(log, 0, ["name", "age"]), "key", "value") == [("age", None)]


def test_list_appends_keep_repeats_and_order(spark):
    old = list_store(spark.createDataFrame([(1, "l", "x", 10), (1, "l", "y", 20)], STRING_LOG))
    new = spark.createDataFrame([(1, "l", "z", 40), (1, "l", "y", 30), (1, "l", "y", 30), (1, "m", "q", 5)],
                                STRING_LOG)
    after = append_to_lists(old, new)
    assert _rows(after, "key", "item_no", "value") == [
        ("l", 1, "x"), ("l", 2, "y"), ("l", 3, "y"), ("l", 4, "z"), ("m", 1, "q")]


def test_hash_writes_keep_other_fields_and_store_nulls(spark):
    current = hash_store(spark.createDataFrame([(2, "h", "a", "1", 1), (2, "h", "b", "2", 2)], HASH_LOG))
    current = current.join(spark.createDataFrame([(2, "h", "a", 1), (2, "h", "b", 2)],
                                                 "db int, key string, field string, seq bigint"),
                           ["db", "key", "field"])
    writes = spark.createDataFrame([(2, "h", "b", None, 3), (2, "h", "c", "3", 4)], HASH_LOG)
    assert _rows(apply_hash_writes(current, writes), "field", "value") == [("a", "1"), ("b", None), ("c", "3")]


def test_patterns_are_per_database_and_kind(spark):
    keys = spark.createDataFrame([("string", 0, "a.b1"), ("string", 0, "axb1"), ("string", 0, "A.b1"),
                                  ("list", 0, "a.b2"), ("string", 1, "a.b3")], "kind string, db int, key string")
    got = _rows(match_patterns(keys, [(1, 0, "string", "a.b*"), (2, 0, "string", "a.b*")]), "pattern_id", "key")
    assert got == [(1, "a.b1"), (2, "a.b1")]


def test_any_number_of_patterns_without_pairing_all_keys(spark):
    keys = spark.range(3000).selectExpr("'string' AS kind", "0 AS db", "concat('user:', id) AS key")
    patterns = spark.range(150_000).selectExpr("id AS pattern_id", "0 AS db", "'string' AS kind", "concat('user:', id, '[!0-4]') AS pattern")
    matched = match_patterns(keys, patterns)
    found = {(r["pattern_id"], r["key"]) for r in matched.collect()}
    assert found == {(i // 10, f"user:{i}") for i in range(10, 3000) if i % 10 > 4}


def test_string_store_from_log(spark):
    log = spark.createDataFrame([(0, "k", "v1", 1), (0, "k", "v2", 2), (0, "k", "v2", 2)], STRING_LOG)
    assert _rows(string_store(log), "key", "value") == [("k", "v2")]


def test_writes_with_a_null_key_raise(spark):
    import pytest
    log = spark.createDataFrame([(0, None, "v", 1)], STRING_LOG)
    with pytest.raises(Exception):
        string_store(log).collect()
    with pytest.raises(Exception):
        list_store(log).collect()
    hashes = spark.createDataFrame([(0, "h", None, "v", 1)], HASH_LOG)
    with pytest.raises(Exception):
        hash_store(hashes).collect()


def _seq_split(df, parts=3):
    """The log cut into ``parts`` batches by seq range, earliest first."""
    from pyspark.sql import functions as F
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    return [df.where((F.col("seq") >= bounds[0] + i * step) & (F.col("seq") < bounds[0] + (i + 1) * step))
            for i in range(parts)]


def test_string_and_hash_batches_equal_one_write(spark, odd):
    kv = spark.read.parquet(f"{odd}/kv_ops.parquet")
    hashes = spark.read.parquet(f"{odd}/hash_ops.parquet")
    for log, apply, store, cols in ((kv, apply_string_writes, string_store, ("db", "key", "value")),
                                    (hashes, apply_hash_writes, hash_store, ("db", "key", "field", "value"))):
        batches = _seq_split(log)
        current = store(batches[0], keep_seq=True)
        for batch in batches[1:]:
            current = apply(current, batch)
        current = apply(current, batches[1])
        assert _rows(current, *cols) == _rows(store(log), *cols)


def test_later_list_appends_only_add_higher_positions(spark, odd):
    log = spark.read.parquet(f"{odd}/list_ops.parquet")
    early, middle, late = _seq_split(log)
    before = list_store(early.unionByName(middle))
    after = append_to_lists(before, late)
    old = set(_rows(before, "db", "key", "item_no", "value"))
    new = set(_rows(after, "db", "key", "item_no", "value"))
    assert old <= new
    tops = {}
    for db, key, item_no, _ in old:
        tops[(db, key)] = max(tops.get((db, key), 0), item_no)
    assert all(item_no > tops.get((db, key), 0) for db, key, item_no, _ in new - old)
    assert _rows(after, "db", "key", "item_no", "value") == _rows(list_store(log), "db", "key", "item_no", "value")
