"""Jobs over the key-value collections: string writes (``kv_ops``), list appends
(``list_ops``) and hash field writes (``hash_ops``), each a log with a write sequence.

Stored state is derived from the logs (latest write per key or field, appends in seq
order), written as a new store version, and read back by key, by pattern or whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_analytics.operators.collections import (
    existing_keys, hash_store, key_matches, list_store, lookup_strings, match_patterns, materialize_hashes,
    materialize_lists, read_hash_fields, read_list_values, read_strings, string_store,
)
from keyed_analytics.operators.sketches import distinct_estimate
from keyed_analytics.plans.inputs import load
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.versions import DeltaStore

# Default databases and names: strings in database 0 (keys name and age), lists in
# database 1 (pattern 2020*), hashes in database 2 (pattern hash_map*).
STRING_DB = 0
LIST_DB = 1
HASH_DB = 2
STRING_KEYS = ("name", "age")
LIST_PATTERN = "2020*"
HASH_PATTERN = "hash_map*"

_LATEST_STRINGS = ("SELECT db, key, value FROM kv_ops "
                   "QUALIFY row_number() OVER (PARTITION BY db, key ORDER BY seq DESC) = 1")
_LIST_APPENDS = "SELECT * FROM list_ops QUALIFY row_number() OVER (PARTITION BY db, key, seq) = 1"
_LATEST_FIELDS = ("SELECT db, key, field, value FROM hash_ops "
                  "QUALIFY row_number() OVER (PARTITION BY db, key, field ORDER BY seq DESC) = 1")


def _ops(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load(spark, folder, name)


def _write_version(df: DataFrame, keys: list[str], root: str) -> DataFrame:
    """Commit ``df`` (one row per key) as version 1 of a store under ``root`` and read it."""
    store = DeltaStore(root, keys, ["seq"] if "seq" in df.columns else [])
    store.write_base(df, 1)
    return store.read(df.sparkSession)


# ---- strings ---------------------------------------------------------------------------

KV_LOOKUP_JOB_SQL = (f"SELECT key, value FROM ({_LATEST_STRINGS}) "
                     f"WHERE db = {STRING_DB} AND key IN ('name', 'age')")


def kv_lookup_job(spark: SparkSession, folder: str, db: int = STRING_DB, keys=STRING_KEYS) -> DataFrame:
    """Values of the given keys in one database (a missing key gives no row)."""
    return read_strings(_ops(spark, folder, "kv_ops"), db, keys)


KV_READ_SQL = (f"SELECT l.lookup_id, l.db, l.key, s.value FROM key_lookups l "
               f"JOIN ({_LATEST_STRINGS}) s ON s.db = l.db AND s.key = l.key")


def kv_read(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values for each requested (db, key) of ``key_lookups``, matched exactly."""
    return lookup_strings(_ops(spark, folder, "kv_ops"), _ops(spark, folder, "key_lookups"))


KV_WRITE_SQL = _LATEST_STRINGS


def kv_write(spark: SparkSession, folder: str) -> DataFrame:
    """The string store after applying every write, committed as a new store version."""
    latest = string_store(_ops(spark, folder, "kv_ops"), keep_seq=True)
    stored = _write_version(latest, ["db", "key"], new_run_dir(spark, "strings"))
    return stored.select("db", "key", "value")


def approx_distinct_keys_per_db(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys written per database (mergeable sketches, < 1% error)."""
    return distinct_estimate(_ops(spark, folder, "kv_ops"), "db", "key", "keys_estimate")


# ---- lists -------------------------------------------------------------------------------

LIST_READ_SQL = f"SELECT value FROM ({_LIST_APPENDS}) WHERE db = {LIST_DB} AND key GLOB '{LIST_PATTERN}'"


def list_read(spark: SparkSession, folder: str, db: int = LIST_DB, pattern: str = LIST_PATTERN) -> DataFrame:
    """Elements of every list whose name matches ``pattern``, flattened without list names."""
    return read_list_values(_ops(spark, folder, "list_ops"), db, pattern)


LIST_WRITE_SQL = (f"SELECT db, key, row_number() OVER (PARTITION BY db, key ORDER BY seq) AS item_no, value "
                  f"FROM ({_LIST_APPENDS})")


def list_write(spark: SparkSession, folder: str) -> DataFrame:
    """Every list element with its position, committed as a new list store version."""
    positions = list_store(_ops(spark, folder, "list_ops"))
    return _write_version(positions, ["db", "key", "item_no"], new_run_dir(spark, "lists"))


LIST_MATERIALIZE_SQL = f"SELECT db, key, list(value ORDER BY seq) AS items FROM ({_LIST_APPENDS}) GROUP BY db, key"


def list_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Each list as one array of its values in append order."""
    return materialize_lists(_ops(spark, folder, "list_ops"))


# ---- hashes --------------------------------------------------------------------------------

HASH_READ_SQL = f"SELECT field, value FROM ({_LATEST_FIELDS}) WHERE db = {HASH_DB} AND key GLOB '{HASH_PATTERN}'"


def hash_read(spark: SparkSession, folder: str, db: int = HASH_DB, pattern: str = HASH_PATTERN) -> DataFrame:
    """(field, value) of every hash whose name matches ``pattern``, flattened."""
    return read_hash_fields(_ops(spark, folder, "hash_ops"), db, pattern)


HASH_WRITE_SQL = _LATEST_FIELDS


def hash_write(spark: SparkSession, folder: str) -> DataFrame:
    """Every hash field with its current value, committed as a new hash store version."""
    latest = hash_store(_ops(spark, folder, "hash_ops"), keep_seq=True)
    stored = _write_version(latest, ["db", "key", "field"], new_run_dir(spark, "hashes"))
    return stored.select("db", "key", "field", "value")


HASH_MATERIALIZE_SQL = (f"SELECT db, key, map_from_entries(list(struct_pack(k := field, v := value))) AS fields "
                        f"FROM ({_LATEST_FIELDS}) GROUP BY db, key")


def hash_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Each hash as one map from field to current value."""
    return materialize_hashes(_ops(spark, folder, "hash_ops"))


# ---- patterns ------------------------------------------------------------------------------

KEY_PATTERN_FILTER_SQL = """
WITH keys AS (
  SELECT DISTINCT 'string' AS kind, db, key FROM kv_ops
  UNION SELECT DISTINCT 'list', db, key FROM list_ops
  UNION SELECT DISTINCT 'hash', db, key FROM hash_ops)
SELECT p.pattern_id, k.key FROM key_patterns p JOIN keys k
  ON k.db = p.db AND k.kind = p.kind AND k.key GLOB p.pattern
"""


def key_pattern_filter(spark: SparkSession, folder: str) -> DataFrame:
    """For each pattern of ``key_patterns``, the existing keys it selects in its db and kind."""
    keys = existing_keys(_ops(spark, folder, "kv_ops"), _ops(spark, folder, "list_ops"), _ops(spark, folder, "hash_ops"))
    return match_patterns(keys, _ops(spark, folder, "key_patterns"))


# ---- writing and reading back all three kinds ----------------------------------------------

KV_COLLECTIONS_JOB_COLUMNS = "kind string, db int, key string, item string, value string"


def kv_collections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the string, list and hash logs, commit each store as a version, and read back
    strings ``name``/``age`` of database 0, lists ``2020*`` of database 1 and hashes
    ``hash_map*`` of database 2 as one table ``(kind, db, key, item, value)``; ``item`` is a
    list position or a hash field."""
    run = new_run_dir(spark, "collections")
    strings = _write_version(string_store(_ops(spark, folder, "kv_ops"), keep_seq=True), ["db", "key"],
                             f"{run}/strings")
    lists = _write_version(list_store(_ops(spark, folder, "list_ops")), ["db", "key", "item_no"], f"{run}/lists")
    hashes = _write_version(hash_store(_ops(spark, folder, "hash_ops"), keep_seq=True), ["db", "key", "field"],
                            f"{run}/hashes")
    s = strings.where((F.col("db") == STRING_DB) & F.col("key").isin(list(STRING_KEYS))).select(
        F.lit("string").alias("kind"), "db", "key", F.lit(None).cast("string").alias("item"), "value")
    lst = lists.where((F.col("db") == LIST_DB) & key_matches(F.col("key"), LIST_PATTERN)).select(
        F.lit("list").alias("kind"), "db", "key", F.col("item_no").cast("string").alias("item"), "value")
    h = hashes.where((F.col("db") == HASH_DB) & key_matches(F.col("key"), HASH_PATTERN)).select(
        F.lit("hash").alias("kind"), "db", "key", F.col("field").alias("item"), "value")
    return s.unionByName(lst).unionByName(h)


KV_COLLECTIONS_JOB_SQL = f"""
SELECT 'string' AS kind, db, key, NULL::VARCHAR AS item, value FROM ({_LATEST_STRINGS})
  WHERE db = {STRING_DB} AND key IN ('name', 'age')
UNION ALL
SELECT 'list', db, key, (row_number() OVER (PARTITION BY db, key ORDER BY seq))::VARCHAR, value FROM ({_LIST_APPENDS})
  WHERE db = {LIST_DB} AND key GLOB '{LIST_PATTERN}'
UNION ALL
SELECT 'hash', db, key, field, value FROM ({_LATEST_FIELDS}) WHERE db = {HASH_DB} AND key GLOB '{HASH_PATTERN}'
"""
