"""Column functions: the salt hash, date predicates and glob patterns."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyed_analytics.functions.dates import in_text_range, is_valid_day
from keyed_analytics.functions.patterns import glob_prefix, glob_regex
from keyed_analytics.functions.salt import key_text, register_salt_hash, salt_of, string_hash
from keyed_analytics.operators.collections import key_matches, literal_prefix

# Hashes and 60-bucket salts of the JVM string hash, including overflow, a remainder
# whose sign matters, the minimum integer, non-Latin text and a surrogate pair.
HASH_VECTORS = [
    ("", 0, 0),
    ("a", 97, 37),
    ("2020-08-06-1", 2124472062, 42),
    ("2020-08-06-1001", -490827149, 29),
    ("2020-08-07-1001", -462197998, 58),
    ("polygenelubricants", -2147483648, 8),
    ("南京", 681525, 45),
    ("😀", 1772899, 19),
]


def java_string_hash(text: str) -> int:
    """The hash in plain Python over UTF-16 code units, for property checks."""
    units = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def test_hash_and_salt_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in HASH_VECTORS], "t string")
    got = {r["t"]: (r["h"], r["s"]) for r in
           df.select("t", string_hash(F.col("t")).alias("h"), salt_of(F.col("t"), 60).alias("s")).collect()}
    for text, h, s in HASH_VECTORS:
        assert got[text] == (h, s)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20), st.integers(min_value=1, max_value=500))
def test_hash_matches_plain_python_for_any_text(spark, texts, n):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", string_hash(F.col("t")).alias("h"), salt_of(F.col("t"), n).alias("s")).collect()
    for r in rows:
        h = java_string_hash(r["t"])
        assert r["h"] == h
        assert r["s"] == abs(int(h - n * int(h / n)))
        assert 0 <= r["s"] < n


def test_sql_function_and_edges(spark):
    fn = register_salt_hash(spark)
    row = spark.sql(f"SELECT {fn}('2020-08-06-1001', 60) a, {fn}(NULL, 60) b, {fn}('a', -60) c").first()
    assert (row["a"], row["b"], row["c"]) == (29, None, 37)
    with pytest.raises(Exception):
        spark.sql(f"SELECT {fn}('a', 0)").collect()


def test_key_text_skips_nulls(spark):
    df = spark.createDataFrame([("d", 1), (None, 2), ("d", None), (None, None)], "d string, m bigint")
    assert [r[0] for r in df.select(key_text("d", "m")).collect()] == ["d-1", "2", "d", ""]


def test_date_range_and_valid_day(spark):
    values = ["2020-08-05", "2020-08-06", "2020-08-06 12:00:00", "2020-08-07", None, "2020/08/06",
              "2020-02-30", "2020-02-29", "2021-02-29", "2020-8-06"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    rows = df.select("d", in_text_range(F.col("d"), "2020-08-06", "2020-08-07").alias("r"),
                     is_valid_day(F.col("d")).alias("v")).collect()
    in_range = [r["d"] for r in rows if r["r"]]
    valid = [r["d"] for r in rows if r["v"]]
    assert in_range == ["2020-08-06", "2020-08-06 12:00:00"]
    assert valid == ["2020-08-05", "2020-08-06", "2020-08-07", "2020-02-29"]


def glob_brute_force(pattern: str, key: str) -> bool:
    """Brute-force matcher over the glob syntax, for comparison."""
    def match(pi: int, ki: int) -> bool:
        if pi == len(pattern):
            return ki == len(key)
        c = pattern[pi]
        if c == "*":
            return any(match(pi + 1, j) for j in range(ki, len(key) + 1))
        if ki == len(key):
            return False
        if c == "?":
            return match(pi + 1, ki + 1)
        if c == "\\" and pi + 1 < len(pattern):
            return key[ki] == pattern[pi + 1] and match(pi + 2, ki + 1)
        if c == "[":
            j = pi + 1
            negate = j < len(pattern) and pattern[j] in "!^"
            if negate:
                j += 1
            k = j + 1 if j < len(pattern) and pattern[j] == "]" else j
            while k < len(pattern) and pattern[k] != "]":
                k += 2 if pattern[k] == "\\" else 1
            if k < len(pattern):
                body, items, i = pattern[j:k], [], 0
                while i < len(body):
                    if body[i] == "\\" and i + 1 < len(body):
                        items.append((body[i + 1], body[i + 1]))
                        i += 2
                    elif i + 2 < len(body) and body[i + 1] == "-":
                        items.append((body[i], body[i + 2]))
                        i += 3
                    else:
                        items.append((body[i], body[i]))
                        i += 1
                hit = any(min(pair) <= key[ki] <= max(pair) for pair in items)
                return hit != negate and match(k + 1, ki + 1)
        return key[ki] == c and match(pi + 1, ki + 1)
    return match(0, 0)


PATTERNS = ["2020*", "2020080[1-7]", "hash_map_1*", "user:?[0-4]", "a.b*", "cfg\\[1\\]", "x\\*y", "*",
            "User:*", "键:*", "[!h]*", "[^h]*", "session:00000000000????", "a]b", "[]a]*", "[a-c-]x", "*a*b*",
            "cfg\\", "[abc", "\\[*", "[a-c-e]x", "[a-c--e]*", "[!a-c-e]x", "[-a]x", "[z-a]x", "[", "[]", "[!]", "?\\?", "(a|b)+$.^{x}&"]
KEYS = ["ax", "dx", "ex", "a?", "\U0001F600x", "(a|b)+$.^{x}&", "^x", "[]", "[!]", "[", "20200801", "20200808", "2020", "hash_map_1", "hash_map_10", "user:10", "user:a4", "user:15", "a.b1",
        "axb1", "A.b1", "cfg[1]", "cfg1", "x*y", "xay", "User:1", "键:配置", "hash", "queue:1", "",
        "session:00000000000abcd", "a]b", "]", "-x", "bx", "a\nb", "line\n", "cfg\\", "[abc", "[x"]


@pytest.mark.parametrize("pattern", PATTERNS)
def test_glob_matches_brute_force(spark, pattern):
    df = spark.createDataFrame([(k,) for k in KEYS], "k string")
    got = sorted(r["k"] for r in df.where(key_matches(F.col("k"), pattern)).collect())
    assert got == sorted(k for k in KEYS if glob_brute_force(pattern, k))


def test_a_column_of_globs_matches_brute_force(spark):
    pairs = [(p, k) for p in PATTERNS for k in KEYS]
    df = spark.createDataFrame(pairs, "p string, k string")
    start, regex = glob_prefix(F.col("p")), glob_regex(F.col("p"))
    rows = df.select("p", "k", F.startswith("k", start).alias("starts"), F.rlike("k", regex).alias("hit")).collect()
    for r in rows:
        assert r["hit"] == glob_brute_force(r["p"], r["k"]), r
        assert r["starts"] or not r["hit"]


def test_literal_prefix():
    assert literal_prefix("hash_map*") == "hash_map"
    assert literal_prefix("cfg\\[1\\]") == "cfg[1]"
    assert literal_prefix("*") == ""
    assert literal_prefix("user:?[0-4]") == "user:"


def test_zero_buckets_fail_without_ansi(spark):
    fn = register_salt_hash(spark)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            spark.sql(f"SELECT {fn}('a', 0)").collect()
        with pytest.raises(Exception):
            spark.range(1).select(salt_of(F.lit("a"), F.lit(0))).collect()
        with pytest.raises(ValueError):
            salt_of(F.lit("a"), 0)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)), min_size=1, max_size=60),
       st.lists(st.text(max_size=12), max_size=10))
def test_valid_day_matches_calendar(spark, triples, junk):
    texts = [f"{y:04d}-{m:02d}-{d:02d}" for y, m, d in triples] + junk + [
        "2020-8-06", "2020-08-06 ", "٢٠٢٠-08-06", "0000-01-01", "0000-02-29"]

    def real(text):
        try:
            return len(text) == 10 and text[4] == "-" and text[7] == "-" and \
                dt.date(int(text[:4]), int(text[5:7]), int(text[8:])).isoformat() == text
        except ValueError:
            return False

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", is_valid_day(F.col("t")).alias("v")).collect()}
    for text in texts:
        expected = text.isascii() and real(text)
        assert got[text] == expected, text
