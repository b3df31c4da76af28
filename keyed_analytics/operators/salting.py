"""Salt maintenance on readings tables: re-salting, checks for wrong salts, and migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_analytics.functions.salt import key_text, salt_of
from keyed_analytics.operators.merge import latest_by_key

KEY_PARTS = ("data_date", "mp_id")


def expected_salt(buckets: int, parts=KEY_PARTS):
    """The salt a row's key text hashes to, as bigint."""
    return salt_of(key_text(*parts), buckets).cast("bigint")


def resalt(df: DataFrame, buckets: int, salt_col: str = "salt", parts=KEY_PARTS) -> DataFrame:
    """Replace each row's salt with the hash salt of its key text; other columns unchanged."""
    return df.withColumn(salt_col, expected_salt(buckets, parts))


def salt_mismatches(df: DataFrame, buckets: int, salt_col: str = "salt") -> DataFrame:
    """Rows whose stored salt differs from the hash salt of their key, with ``expected_salt``."""
    checked = df.select(salt_col, *KEY_PARTS, expected_salt(buckets).alias("expected_salt"))
    return checked.where(~F.col(salt_col).eqNullSafe(F.col("expected_salt")))


def keys_under_many_salts(df: DataFrame) -> DataFrame:
    """(data_date, mp_id) groups stored under two or more distinct salts, with those salts.

    Salts are gathered as sets, which each task deduplicates before the shuffle, so a key's
    set is bounded by the number of salts and exact duplicate rows cannot make it qualify.
    """
    salts = F.array_sort(F.collect_set("salt"))
    grouped = (df.where(F.col("data_date").isNotNull()).groupBy("data_date", "mp_id")
               .agg(salts.alias("salts"))
               .select("data_date", "mp_id", F.size("salts").cast("bigint").alias("salt_count"), "salts"))
    return grouped.where(F.col("salt_count") >= 2)


def migrate_salts(df: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Move every reading to its hash salt, keeping one row per (data_date, mp_id).

    Rows already under the right salt win, then the latest ``updated_at``, then the larger
    energy value. Returns ``(table, quarantine)``; rows with a null date are quarantined.
    """
    quarantine = df.where(F.col("data_date").isNull()).withColumn("reason", F.lit("null_date"))
    valid = df.where(F.col("data_date").isNotNull()).withColumn("_target", expected_salt(buckets))
    order = [F.col("salt") == F.col("_target"), F.col("updated_at"), F.col("energy_kwh")]
    ranked = valid.withColumn("_o", F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]))
    best = latest_by_key(ranked.select("data_date", "mp_id", "_target", "energy_kwh", "updated_at", "_o"),
                         ["data_date", "mp_id"], [F.col("_o")])
    table = best.select(F.col("_target").alias("salt"), "data_date", "mp_id", "energy_kwh", "updated_at")
    return table, quarantine
