"""Jobs that look after what is stored: merging the deltas of a table into a new base, and erasing meters everywhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_analytics.operators.collections import hash_store, list_appends
from keyed_analytics.operators.merge import READING_KEY, merge_with_counts, null_key, reading_order
from keyed_analytics.operators.payloads import handled, integer_member, json_members
from keyed_analytics.operators.ranges import broadcast_if_small
from keyed_analytics.plans.inputs import CHANGES_SCHEMA, METER_KEY, READINGS_SCHEMA, TOPIC_SCHEMA, load, readings_table
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.tables import scan_table, write_table
from keyed_analytics.sources.versions import DeltaStore

# ---- compaction ----------------------------------------------------------------------------

TABLE_COMPACTION_SQL = """
WITH changed AS (SELECT salt, data_date, mp_id, arg_max({'kwh': energy_kwh}, seq).kwh AS energy_kwh, max(seq) AS seq, count(*) AS n
                 FROM meter_day_changes GROUP BY salt, data_date, mp_id),
held AS (SELECT salt, data_date, mp_id, energy_kwh, count(*) OVER (PARTITION BY salt, data_date, mp_id) AS n FROM meter_days
         WHERE data_date IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY salt, data_date, mp_id ORDER BY updated_at DESC NULLS LAST, energy_kwh DESC NULLS LAST) = 1)
SELECT salt, data_date, mp_id, CASE WHEN c.seq IS NULL THEN h.energy_kwh ELSE c.energy_kwh END AS energy_kwh, c.seq,
       coalesce(c.n, 0) + coalesce(h.n, 0) - 1 AS rows_merged
FROM changed c FULL JOIN held h USING (salt, data_date, mp_id)
"""


def readings_with_deltas(root: str) -> DeltaStore:
    """A readings table under ``root`` whose rows are stored as they came; readers merge them by key.

    ``rows_merged`` says how many other rows the last compaction merged into a row.
    """
    return DeltaStore(root, list(READING_KEY), reading_order(), partition_by="salt")


def store_with_deltas(spark: SparkSession, readings: DataFrame, changes: DataFrame, root: str) -> DeltaStore:
    """Store ``readings``, then ``changes`` as one delta for each day of ``changed_at``.

    Readings without a whole key go to ``root/quarantine`` with reason ``null_key``. All versions become
    visible together, so after a stop the store is either complete or still to be written.
    """
    store = readings_with_deltas(f"{root}/table")
    if store.last_version(spark) is not None:
        return store
    run = new_run_dir(spark, "rows-with-deltas")
    readings.where(null_key(READING_KEY)).withColumn("reason", F.lit("null_key")).write.mode("append").parquet(f"{root}/quarantine")
    nothing = F.lit(0).cast("bigint").alias("rows_merged")
    (readings.where(~null_key(READING_KEY)).select(*READING_KEY, "energy_kwh", F.lit(None).cast("bigint").alias("seq"), "updated_at", nothing)
     .write.parquet(f"{run}/readings"))
    day = F.coalesce(F.date_format("changed_at", "yyyy-MM-dd"), F.lit("none")).alias("day")
    (changes.select(*READING_KEY, "energy_kwh", "seq", F.lit(None).cast("timestamp_ntz").alias("updated_at"), nothing, day)
     .hint("rebalance", "day").write.partitionBy("day").parquet(f"{run}/changes"))
    days = [r[0] for r in changes.select(day).distinct().orderBy("day").collect()]
    store.commit_delta_paths(spark, [(0, f"{run}/readings")] + [(i, f"{run}/changes/day={d}") for i, d in enumerate(days, 1)])
    return store


def compact_readings(spark: SparkSession, store: DeltaStore, version: int) -> DataFrame:
    """Merge the base and deltas of ``store`` into a new base, committed as ``version``; returns the new base.

    It is written beside the old files, which stay readable until it is committed. A repeated run finds it
    committed and changes nothing; compacting again under a higher version merges nothing.
    """
    if not store.is_committed(spark, version):
        store.write_base(merge_with_counts(store.read(spark, merged=False)), version)
    return store.read(spark, version).select(*READING_KEY, "energy_kwh", "seq", "rows_merged")


def table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table with its daily deltas merged into a new base, and how many rows were merged away for each key."""
    store = store_with_deltas(spark, load(spark, folder, "meter_days", READINGS_SCHEMA), load(spark, folder, "meter_day_changes", CHANGES_SCHEMA),
                              new_run_dir(spark, "compaction"))
    return compact_readings(spark, store, store.last_version(spark) + 1)


# ---- erasure -------------------------------------------------------------------------------

# The list that names the meters to erase.
ERASURE_DB, ERASURE_LIST = 1, "20200810"

METER_ERASURE_JOB_SQL = f"""
WITH named AS (SELECT DISTINCT TRY_CAST(value AS BIGINT) AS mp_id FROM list_ops
               WHERE db = {ERASURE_DB} AND key = '{ERASURE_LIST}' AND TRY_CAST(value AS BIGINT)::VARCHAR = value),
fields AS (SELECT DISTINCT db, key, field FROM hash_ops),
items AS (SELECT DISTINCT db, key, seq, value FROM list_ops),
payloads AS (SELECT (msg->>'$.mp_id')::BIGINT AS mp_id FROM topic_records
             WHERE coalesce(json_valid(msg), false) AND json_type(msg) = 'OBJECT' AND json_type(msg, '$.mp_id') IN ('BIGINT', 'UBIGINT'))
SELECT mp_id, (SELECT count(*) FROM meter_days t WHERE t.mp_id = n.mp_id) AS table_rows,
       (SELECT count(*) FROM meter_day_changes c WHERE c.mp_id = n.mp_id) AS change_rows,
       (SELECT count(*) FROM fields f WHERE f.key = '{METER_KEY}' || n.mp_id) AS hash_fields,
       (SELECT count(*) FROM items i WHERE i.value = n.mp_id::VARCHAR) AS list_items,
       (SELECT count(*) FROM payloads p WHERE p.mp_id = n.mp_id) AS topic_rows
FROM named n
"""


def _payload_meter(record: Column) -> Column:
    return integer_member(json_members(record["msg"], ("mp_id",))["mp_id"])


# For each store, its rows with the text ``_meter``: the id of the meter that a row belongs to, or another text or null.
OWNERS = {
    "table": lambda rows: rows.withColumn("_meter", F.col("mp_id").cast("string")),
    "change": lambda rows: rows.withColumn("_meter", F.col("mp_id").cast("string")),
    "hash": lambda rows: rows.withColumn("_meter", F.when(F.startswith("key", F.lit(METER_KEY)), F.substring("key", len(METER_KEY) + 1, 2**31 - 1))),
    "list": lambda rows: rows.withColumn("_meter", F.col("value")),
    "topic": lambda rows: handled(rows, _payload_meter, "_meter").withColumn("_meter", F.col("_meter").cast("string")),
}
REPORT = {"table": "table_rows", "change": "change_rows", "hash": "hash_fields", "list": "list_items", "topic": "topic_rows"}


def write_stores(stores: dict[str, DataFrame], root: str) -> None:
    """Write the stores below ``root``, each in a new folder; readings are partitioned by salt."""
    for name, rows in stores.items():
        if name == "table":
            write_table(rows, readings_table(f"{root}/table", full=True), mode="errorifexists")
        else:
            rows.write.parquet(f"{root}/{name}")


def open_stores(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stores that ``write_stores`` has written below ``root``."""
    return {name: scan_table(spark, readings_table(f"{root}/table", full=True)) if name == "table" else spark.read.parquet(f"{root}/{name}")
            for name in OWNERS}


def meters_to_erase(lists: DataFrame) -> DataFrame:
    """``mp_id`` of each element of the erasure list that is exactly the decimal text of a 64-bit integer."""
    number = F.col("value").try_cast("bigint")
    return (lists.where((F.col("db") == ERASURE_DB) & (F.col("key") == ERASURE_LIST) & (number.cast("string") == F.col("value")))
            .select(number.alias("mp_id")).distinct())


def erase_meters(spark: SparkSession, stores: dict[str, DataFrame], root: str) -> DataFrame:
    """Write copies of ``stores`` without the meters that their erasure list names below ``root``, a new folder.

    Returns the number of rows removed from each store, one row for each named meter. The given stores
    aren't changed, so a stopped erasure can be repeated into another folder. Remove them, with all
    their versions and backups, once this has returned.
    """
    owned = {name: OWNERS[name](rows) for name, rows in stores.items()}
    meters_to_erase(stores["list"]).write.parquet(f"{root}/erased")
    named = spark.read.parquet(f"{root}/erased").select("mp_id", F.col("mp_id").cast("string").alias("_meter"))
    wanted = broadcast_if_small(named.select("_meter"))
    counts = [rows.join(wanted, "_meter", "left_semi").groupBy("_meter").agg(F.count("*").alias("_n")).withColumn("_store", F.lit(name))
              for name, rows in owned.items()]
    totals = reduce(DataFrame.unionByName, counts).groupBy("_meter").agg(
        *[F.sum(F.when(F.col("_store") == name, F.col("_n"))).alias(column) for name, column in REPORT.items()])
    (named.join(totals, "_meter", "left").select("mp_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in REPORT.values()])
     .write.parquet(f"{root}/report"))
    write_stores({name: rows.join(wanted, "_meter", "left_anti").drop("_meter") for name, rows in owned.items()}, root)
    return spark.read.parquet(f"{root}/report")


def meter_erasure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the tables, erase the meters that list 20200810 names from every store, and report what was removed."""
    run = new_run_dir(spark, "erasure")
    write_stores({
        "table": load(spark, folder, "meter_days", READINGS_SCHEMA), "change": load(spark, folder, "meter_day_changes", CHANGES_SCHEMA),
        "hash": hash_store(load(spark, folder, "hash_ops"), keep_seq=True), "list": list_appends(load(spark, folder, "list_ops")),
        "topic": load(spark, folder, "topic_records", TOPIC_SCHEMA)}, f"{run}/before")
    before = open_stores(spark, f"{run}/before")
    report = erase_meters(spark, before, f"{run}/after")
    for name, rows in before.items():  # written above; nothing of the meters may stay there
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{run}/before/{name}")
    return report
