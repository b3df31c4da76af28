"""The salt hash: spreads keyed rows over a fixed number of buckets.

A row's salt is ``|h rem n|`` where ``h`` is the JVM's 32-bit string hash of the row's key
text (``h = 31*h + u`` over UTF-16 code units, wrapping at 2^32) and the remainder keeps
the sign of ``h``. Salts are stored inside keys, so they must match that definition bit for
bit: Spark's ``hash``/``xxhash64`` and ``pmod`` give different buckets.

The hash runs inside the JVM through ``java_method`` on ``java.util.Objects.hashCode``,
which for a string is exactly ``String.hashCode``; no Python is involved per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KEY_SEPARATOR = "-"


def string_hash(text: Column) -> Column:
    """The JVM ``String.hashCode`` of ``text`` as an int; null for null text."""
    hashed = F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), text).cast("int")
    return F.when(text.isNotNull(), hashed)


ZERO_BUCKETS_MESSAGE = "salt bucket count must not be zero"


def salt_of(text: Column, buckets: int | Column) -> Column:
    """Bucket of ``text`` among ``buckets`` salts, as an int.

    A zero bucket count raises whatever the session's ANSI setting; a negative count acts
    like its absolute value.
    """
    if not isinstance(buckets, Column) and int(buckets) == 0:
        raise ValueError(ZERO_BUCKETS_MESSAGE)
    n = buckets if isinstance(buckets, Column) else F.lit(int(buckets))
    checked = F.when(n == 0, F.raise_error(F.lit(ZERO_BUCKETS_MESSAGE)).cast("int")).otherwise(n)
    return F.abs(string_hash(text) % checked)


def key_text(*parts: str | Column) -> Column:
    """Key columns joined by '-' as text, skipping null parts (numbers as decimal text)."""
    cols = [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    return F.concat_ws(KEY_SEPARATOR, *cols)


SALT_HASH_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING, salt_num INT) RETURNS INT "
    "RETURN CASE WHEN salt_num = 0 THEN CAST(raise_error('salt bucket count must not be zero') AS INT) "
    "WHEN text IS NULL THEN NULL "
    "ELSE abs(CAST(java_method('java.util.Objects', 'hashCode', text) AS INT) % salt_num) END"
)


def register_salt_hash(spark: SparkSession, name: str = "salt_hash") -> str:
    """Make ``name(text, n)`` callable from SQL text in this session; returns the name."""
    spark.sql(SALT_HASH_FUNCTION_SQL.format(name=name))
    return name
