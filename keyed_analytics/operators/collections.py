"""Key-value collections kept as DataFrames: strings, lists and hashes in numbered databases.

Writes arrive as logs with a caller-supplied ``seq`` (a higher seq is a later write; rows
sharing a seq within a key are one write). The stored state is derived from the log:

* strings ``(db, key, value)``: the value of the highest-seq write per key;
* lists ``(db, key, item_no, value)``: appended values in seq order, repeats kept;
* hashes ``(db, key, field, value)``: the value of the highest-seq write per field.

A null value is stored as null, never treated as a delete. Lists and hashes use one row
per element, so a large collection spreads over partitions instead of filling one cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyed_analytics.functions.patterns import glob_prefix, glob_regex, glob_to_regex
from keyed_analytics.operators.merge import latest_by_key
from keyed_analytics.operators.positions import number_within_groups


def literal_prefix(pattern: str) -> str:
    """The literal text every key matching the glob must start with."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch in "*?[":
            break
        if ch == "\\":
            if i + 1 >= len(pattern):
                break
            out.append(pattern[i + 1])
            i += 2
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def key_matches(key: Column, pattern: str) -> Column:
    """Whole-key glob match; a literal prefix is also stated so Parquet can skip row groups."""
    prefix = literal_prefix(pattern)
    cond = key.rlike(glob_to_regex(pattern))
    return key.startswith(prefix) & cond if prefix else cond


def _required(name: str) -> Column:
    """The column, raising when a row holds null there (a write needs its whole key)."""
    return F.when(F.col(name).isNull(), F.raise_error(F.lit(f"write with a null {name}"))).otherwise(
        F.col(name)).alias(name)


# ---- strings -------------------------------------------------------------------------

def string_store(ops: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Stored strings from a write log ``(db, key, value, seq)``: latest value per (db, key),
    with the winning write's ``seq`` when ``keep_seq``. A write with a null db, key or seq
    raises."""
    writes = ops.select(_required("db"), _required("key"), "value", _required("seq"))
    latest = latest_by_key(writes, ["db", "key"], ["seq"])
    return latest if keep_seq else latest.select("db", "key", "value")


def read_strings(ops: DataFrame, db: int, keys: Sequence[str]) -> DataFrame:
    """Values of the requested keys in ``db`` (missing keys give no row), as (key, value).

    The key filter runs before the merge, so only the requested keys' writes are read
    and aggregated; Parquet receives it as a pushed ``IN`` filter.
    """
    wanted = ops.where((F.col("db") == F.lit(db)) & F.col("key").isin(list(keys)))
    return string_store(wanted).select("key", "value")


def lookup_strings(ops: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per lookup ``(lookup_id, db, key)`` whose key is stored, with its value.

    The log is first semi-joined with the requested keys (broadcast when the planner
    sees a small request table), so the merge only touches requested keys.
    """
    requested = lookups.select("db", "key").distinct()
    relevant = ops.join(requested, ["db", "key"], "left_semi")
    store = string_store(relevant)
    return lookups.join(store, ["db", "key"], "inner").select("lookup_id", "db", "key", "value")


# ---- lists ---------------------------------------------------------------------------

def list_appends(ops: DataFrame) -> DataFrame:
    """One row per append ``(db, key, seq, value)``; copies sharing a seq count once.

    Copies agree on their value, so a whole-row ``distinct`` removes them; unlike a
    distinct on ``(db, key, seq)`` it carries no text in aggregation buffers and runs as a
    hash aggregate. An append with a null db, key or seq raises.
    """
    return ops.select(_required("db"), _required("key"), _required("seq"), "value").distinct()


def list_store(ops: DataFrame) -> DataFrame:
    """Every list element with its 1-based position ``item_no`` in seq order."""
    numbered = number_within_groups(list_appends(ops), ["db", "key"], "seq", out_col="item_no")
    return numbered.select("db", "key", "item_no", "value")


def read_list_values(ops: DataFrame, db: int, pattern: str) -> DataFrame:
    """Elements of every list in ``db`` whose name matches ``pattern``, flattened (value only)."""
    matching = ops.where((F.col("db") == F.lit(db)) & key_matches(F.col("key"), pattern))
    return list_appends(matching).select("value")


def materialize_lists(ops: DataFrame) -> DataFrame:
    """One row per list with ``items``: its values in seq order (repeats and nulls kept).

    The output holds each list in a single array value, so each list is gathered in one
    task by definition; the log is deduplicated and reduced to (seq, value) pairs first.
    """
    appends = list_appends(ops)
    gathered = appends.groupBy("db", "key").agg(F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("_e"))
    return gathered.select("db", "key", F.transform("_e", lambda e: e["value"]).alias("items"))


# ---- hashes --------------------------------------------------------------------------

def hash_store(ops: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Stored hash fields from a log ``(db, key, field, value, seq)``: latest value per
    field, with the winning write's ``seq`` when ``keep_seq``. A write with a null db, key,
    field or seq raises."""
    writes = ops.select(_required("db"), _required("key"), _required("field"), "value", _required("seq"))
    reduced = latest_by_key(writes, ["db", "key", "field"], ["seq"])
    return reduced if keep_seq else reduced.select("db", "key", "field", "value")


def read_hash_fields(ops: DataFrame, db: int, pattern: str) -> DataFrame:
    """(field, value) of every hash in ``db`` whose name matches ``pattern``, flattened."""
    matching = ops.where((F.col("db") == F.lit(db)) & key_matches(F.col("key"), pattern))
    return hash_store(matching).select("field", "value")


def materialize_hashes(ops: DataFrame) -> DataFrame:
    """One row per hash with ``fields``: a map from each written field to its current value."""
    fields = hash_store(ops)
    return fields.groupBy("db", "key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))


def hash_columns(store: DataFrame, db: int, fields: Sequence[str]) -> DataFrame:
    """One row per hash of ``db`` that has any of ``fields``: its ``key`` and one column for each field, null if it isn't set."""
    mine = store.where((F.col("db") == F.lit(db)) & F.col("field").isin(list(fields)))
    return mine.groupBy("key").agg(*[F.max(F.when(F.col("field") == F.lit(f), F.col("value"))).alias(f) for f in fields])


# ---- patterns over existing keys -----------------------------------------------------

def existing_keys(strings: DataFrame, lists: DataFrame, hashes: DataFrame) -> DataFrame:
    """Distinct ``(kind, db, key)`` written in each collection kind (null values count)."""
    parts = [ops.select(F.lit(kind).alias("kind"), "db", "key")
             for kind, ops in (("string", strings), ("list", lists), ("hash", hashes))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def match_patterns(keys: DataFrame, patterns: DataFrame | Sequence[tuple[int, int, str, str]]) -> DataFrame:
    """(pattern_id, key) for every pattern and distinct key it matches in its own db and kind.

    ``keys`` holds distinct ``(kind, db, key)``; ``patterns`` holds ``(pattern_id, db, kind, pattern)``.
    A pattern meets only the keys that start with its literal text: each key is cut to the
    lengths such texts have in its db and kind, and the cut keys are joined. Only patterns that begin
    with a wildcard meet every key there.
    """
    if not isinstance(patterns, DataFrame):
        patterns = keys.sparkSession.createDataFrame(list(patterns), "pattern_id bigint, db int, kind string, pattern string")
    globs = patterns.select("pattern_id", "db", "kind", glob_prefix(F.col("pattern")).alias("_start"),
                            glob_regex(F.col("pattern")).alias("_regex"))
    lengths = globs.select("db", "kind", F.length("_start").alias("_length")).distinct()
    cut = (keys.join(lengths, ["db", "kind"]).where(F.length("key") >= F.col("_length"))
           .select("db", "kind", "key", F.substring("key", F.lit(1), F.col("_length")).alias("_start")))
    return (cut.join(globs, ["db", "kind", "_start"]).where(F.rlike("key", F.col("_regex")))
            .select("pattern_id", "key"))


# ---- incremental writes to stored collections --------------------------------------------

def apply_string_writes(current: DataFrame, writes: DataFrame) -> DataFrame:
    """New string store ``(db, key, value, seq)`` after applying ``writes`` to ``current``.

    Both carry ``seq``; for each key the highest seq wins, so keys not written keep their
    value, re-applying a batch changes nothing and batches may arrive in any order.
    """
    cols = ["db", "key", "value", "seq"]
    return latest_by_key(current.select(*cols).unionByName(writes.select(*cols)), ["db", "key"], ["seq"])


def apply_hash_writes(current: DataFrame, writes: DataFrame) -> DataFrame:
    """New hash store ``(db, key, field, value, seq)``: written fields take the new value
    (null included), other fields of the same hash stay."""
    cols = ["db", "key", "field", "value", "seq"]
    return latest_by_key(current.select(*cols).unionByName(writes.select(*cols)), ["db", "key", "field"], ["seq"])


def append_to_lists(current: DataFrame, appends: DataFrame) -> DataFrame:
    """New list store ``(db, key, item_no, value)`` with ``appends`` placed after each list's
    last element in seq order (repeats kept); lists not appended to are unchanged.

    ``appends`` holds ``(db, key, value, seq)``; copies sharing a seq count once.
    """
    tails = current.groupBy("db", "key").agg(F.max("item_no").alias("_tail"))
    numbered = number_within_groups(list_appends(appends), ["db", "key"], "seq", out_col="_n")
    added = (numbered.join(tails, ["db", "key"], "left")
             .select("db", "key", (F.coalesce(F.col("_tail"), F.lit(0)) + F.col("_n")).alias("item_no"), "value"))
    return current.select("db", "key", "item_no", "value").unionByName(added)
