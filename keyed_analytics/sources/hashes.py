"""Hashes kept in a versioned store: opened where they lie, changed field by field, and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_analytics.session import work_root
from keyed_analytics.sources.versions import DeltaStore

FIELD_KEY = ("db", "key", "field")


def open_hashes(root: str) -> DeltaStore:
    """The hash store under ``root``: one row per ``(db, key, field)`` with its ``value`` and the ``seq`` of its write."""
    return DeltaStore(root, list(FIELD_KEY), ["seq"])


def set_fields(spark: SparkSession, store: DeltaStore, fields: DataFrame) -> None:
    """Set hash fields ``(db, key, field, value)``, one row each; all other fields and hashes stay as they are.

    The new value replaces whatever the field held, null included. Only fields that hold another
    value are written, so setting the same values again changes nothing. A store that doesn't exist
    yet is created.
    """
    work_root(spark)
    fields = fields.select(*FIELD_KEY, "value")
    last = store.last_version(spark)
    if last is None:
        store.write_base(fields.withColumn("seq", F.lit(0).cast("bigint")), 1)
        return
    stored = store.read(spark)
    seq = (stored.agg(F.max("seq")).first()[0] or 0) + 1
    held = stored.select(*FIELD_KEY, F.struct("value").alias("_held"))
    changed = (fields.join(held, list(FIELD_KEY), "left")
               .where(~F.struct("value").eqNullSafe(F.col("_held")))
               .select(*FIELD_KEY, "value", F.lit(seq).cast("bigint").alias("seq")).checkpoint())
    if not changed.isEmpty():
        store.write_delta(changed, last + 1)
