"""Jobs over the salted readings table (``meter_days``) and its change feed (``meter_day_changes``).

The readings table is keyed by ``(salt, data_date, mp_id)``; the salt is the 60-bucket hash
of ``data_date-mp_id``, which spreads one day of one busy meter population over many
buckets and partitions. These jobs salt, store, scan, check, merge and repair that table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_analytics.functions.dates import in_text_range, is_valid_day
from keyed_analytics.functions.salt import key_text, register_salt_hash, salt_of
from keyed_analytics.operators.merge import (
    READING_KEY, changes_for_merge, null_key, reduce_changes, reduce_stored_readings, stored_reading_order,
    upsert_readings,
)
from keyed_analytics.operators.quality import drop_exact_duplicates, invalid_dates, rows_per_day
from keyed_analytics.operators.ranges import (
    count_rows, rows_per_window, salt_range_filter, salted_range_scan, serial_union, union_queries,
    window_row_counts,
)
from keyed_analytics.operators.salting import keys_under_many_salts, migrate_salts, resalt, salt_mismatches
from keyed_analytics.operators.sketches import distinct_estimate, heavy_hitters, top_items
from keyed_analytics.plans.duckdb_sql import duckdb_reading_salt, duckdb_valid_day
from keyed_analytics.plans.inputs import (
    CHANGES_SCHEMA, READINGS_SCHEMA, load, readings_source, readings_table,
)
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.tables import (
    KeyedTable, create_empty_table, insert_by_position, insert_into, register_view, scan_table, stored_view,
    write_table,
)
from keyed_analytics.sources.topics import stream_table
from keyed_analytics.sources.versions import DeltaStore
from keyed_analytics.streaming.stateful import apply_changes_stream, lateness_counts_stream

# Default parameters: 60 salt buckets, the day range [2020-08-06, 2020-08-07), and a range
# scan over salts 0 and 1.
BUCKETS = 60
DAY_FROM = "2020-08-06"
DAY_TO = "2020-08-07"
SCAN_SALTS = (0, 1)
ONE_SALT = 1

_SALT = duckdb_reading_salt(BUCKETS)
_DAY = f"data_date >= '{DAY_FROM}' AND data_date < '{DAY_TO}'"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "meter_days", READINGS_SCHEMA)


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "meter_day_changes", CHANGES_SCHEMA)


def _view_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# ---- storing and scanning --------------------------------------------------------------

METERS_REPORTED_ON_DAY_SQL = f"SELECT {_SALT}::BIGINT AS salt, data_date, mp_id FROM meter_days WHERE {_DAY}"


def meters_reported_on_day(spark: SparkSession, folder: str, day_from: str = DAY_FROM, day_to: str = DAY_TO,
                           buckets: int = BUCKETS) -> DataFrame:
    """Meters that reported in ``[day_from, day_to)``: salt the table into ``buckets``,
    store it partitioned by salt, read it back and scan every salt for the day range."""
    source = scan_table(spark, readings_source(folder))
    stored = readings_table(new_run_dir(spark, "reported-on-day") + "/readings")
    write_table(resalt(source, buckets), stored, mode="errorifexists")
    return salted_range_scan(scan_table(spark, stored), range(buckets), day_from, day_to)


TABLE_SCAN_SQL = "SELECT salt, data_date, mp_id FROM meter_days"


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored readings with exactly the catalog's columns, in catalog order."""
    return scan_table(spark, readings_source(folder))


TABLE_WRITE_SQL = f"SELECT * FROM meter_days UNION ALL SELECT * FROM meter_days WHERE {_DAY}"


def table_write(spark: SparkSession, folder: str, mode: str = "append") -> DataFrame:
    """Write all readings to an empty salt-partitioned table, append the day's rows again
    under the same save mode, and read the table back (append never merges keys)."""
    target = readings_table(new_run_dir(spark, "table-write") + "/readings", full=True)
    create_empty_table(spark, target)
    rows = _readings(spark, folder)
    write_table(rows, target, mode=mode)
    write_table(rows.where(in_text_range(F.col("data_date"), DAY_FROM, DAY_TO)), target, mode=mode)
    return scan_table(spark, target)


SQL_OVER_VIEW_SQL = "SELECT * FROM meter_days"


def sql_over_view(spark: SparkSession, folder: str, query: str = "SELECT * FROM {view}") -> DataFrame:
    """Register the readings table under a fresh view name and run ``query`` over it."""
    view = register_view(_readings(spark, folder), _view_name("meter_days"))
    return spark.sql(query.format(view=view))


INSERT_SELECT_SQL = (f"SELECT salt, data_date, mp_id FROM meter_days "
                     f"UNION ALL SELECT {_SALT}::BIGINT, data_date, mp_id FROM meter_days")


def insert_select(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Copy the readings' key columns to a stored table, then run ``INSERT INTO`` on its view with
    re-salted rows, matched by position."""
    target = readings_table(new_run_dir(spark, "insert-select") + "/readings")
    write_table(scan_table(spark, readings_source(folder)), target, mode="errorifexists")
    source_view = register_view(_readings(spark, folder), _view_name("source"))
    fn = register_salt_hash(spark)
    insert_into(spark, stored_view(spark, target, _view_name("target")),
                f"SELECT {fn}(concat_ws('-', data_date, mp_id), {buckets}), data_date, mp_id FROM {source_view}", target)
    return scan_table(spark, target)


# ---- salting ---------------------------------------------------------------------------

RESALT_SQL = f"SELECT {_SALT}::BIGINT AS salt, data_date, mp_id, energy_kwh, updated_at FROM meter_days"


def resalt_readings(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Every reading with its salt replaced by the hash salt of its date and meter id."""
    return resalt(_readings(spark, folder), buckets)


SALT_HASH_FUNCTION_SQL = f"SELECT {_SALT}::INT AS salt, count(*) AS row_count FROM meter_days GROUP BY 1"


def salt_hash_function(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Rows per salt bucket, grouped by the SQL-callable ``salt_hash`` function."""
    view = register_view(_readings(spark, folder), _view_name("meter_days"))
    fn = register_salt_hash(spark)
    return spark.sql(f"SELECT {fn}(concat_ws('-', data_date, mp_id), {buckets}) AS salt, count(*) AS row_count "
                     f"FROM {view} GROUP BY 1")


SALT_MISMATCH_CHECK_SQL = (
    f"SELECT salt, data_date, mp_id, expected_salt FROM "
    f"(SELECT salt, data_date, mp_id, {_SALT}::BIGINT AS expected_salt FROM meter_days) "
    f"WHERE salt IS DISTINCT FROM expected_salt")


def salt_mismatch_check(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Stored readings whose salt is not the hash salt of their key."""
    return salt_mismatches(_readings(spark, folder), buckets)


KEY_UNDER_MANY_SALTS_SQL = (
    "SELECT data_date, mp_id, count(DISTINCT salt) AS salt_count, list_sort(list(DISTINCT salt)) AS salts "
    "FROM meter_days WHERE data_date IS NOT NULL GROUP BY data_date, mp_id HAVING count(DISTINCT salt) >= 2")


def key_under_many_salts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose (data_date, mp_id) is stored under more than one salt."""
    return keys_under_many_salts(_readings(spark, folder))


SALT_MIGRATION_SQL = (
    f"SELECT new_salt AS salt, data_date, mp_id, energy_kwh, updated_at FROM "
    f"(SELECT *, {_SALT}::BIGINT AS new_salt FROM meter_days WHERE data_date IS NOT NULL) "
    f"QUALIFY row_number() OVER (PARTITION BY data_date, mp_id ORDER BY (salt = new_salt) DESC, "
    f"updated_at DESC NULLS LAST, energy_kwh DESC NULLS LAST) = 1")


def salt_migration(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Move each reading to its hash salt, one row per (data_date, mp_id), written as a new
    salt-partitioned table version; rows with a null date are quarantined."""
    run = new_run_dir(spark, "salt-migration")
    table, quarantine = migrate_salts(_readings(spark, folder), buckets)
    quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    target = readings_table(f"{run}/readings-v1", full=True)
    write_table(table, target, mode="errorifexists")
    return scan_table(spark, target)


# ---- range scans -------------------------------------------------------------------------

SALT_RANGE_FILTER_SQL = f"SELECT * FROM meter_days WHERE salt = {ONE_SALT} AND {_DAY}"


def salt_range_filter_job(spark: SparkSession, folder: str, salt: int = ONE_SALT, lo: str = DAY_FROM,
                          hi: str = DAY_TO) -> DataFrame:
    """Rows of one stored salt whose date lies in ``[lo, hi)``."""
    return salt_range_filter(_readings(spark, folder), salt, lo, hi)


SALTED_RANGE_SCAN_SQL = f"SELECT * FROM meter_days WHERE salt IN (0, 1) AND {_DAY}"


def salted_range_scan_job(spark: SparkSession, folder: str, salts=SCAN_SALTS, lo: str = DAY_FROM,
                          hi: str = DAY_TO) -> DataFrame:
    """Rows of the given salts whose date lies in ``[lo, hi)``, as one scan."""
    return salted_range_scan(_readings(spark, folder), salts, lo, hi)


COUNT_ROWS_SQL = f"SELECT count(*) AS row_count FROM meter_days WHERE salt IN (0, 1) AND {_DAY}"


def count_rows_job(spark: SparkSession, folder: str, salts=SCAN_SALTS, lo: str = DAY_FROM,
                   hi: str = DAY_TO) -> DataFrame:
    """Number of rows the salted range scan returns, duplicates included."""
    return count_rows(salted_range_scan(_readings(spark, folder), salts, lo, hi))


UNION_QUERIES_SQL = (
    "SELECT w.window_id, m.salt, m.data_date, m.mp_id FROM scan_windows w JOIN meter_days m "
    "ON m.salt = w.salt AND m.data_date >= w.date_from AND m.data_date < w.date_to")


def union_window_queries(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of all scan-window queries with the id of the window that selected them."""
    rows = _readings(spark, folder).select("salt", "data_date", "mp_id")
    matched = rows_per_window(rows, load(spark, folder, "scan_windows"))
    return matched.select("window_id", "salt", "data_date", "mp_id")


WINDOW_UNION_COUNTS_SQL = (
    "SELECT w.window_id, w.scan_name, count(m.salt) AS row_count FROM scan_windows w LEFT JOIN meter_days m "
    "ON m.salt = w.salt AND m.data_date >= w.date_from AND m.data_date < w.date_to "
    "GROUP BY w.window_id, w.scan_name")


def window_union_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows selected by each scan window, zero for windows that select nothing."""
    return window_row_counts(_readings(spark, folder), load(spark, folder, "scan_windows"))


METER_RANGE_COUNT_JOB_SQL = (f"SELECT count(*) AS serial_count, count(*) AS union_count FROM meter_days "
                             f"WHERE salt IN (0, 1) AND {_DAY}")


def meter_range_count_job(spark: SparkSession, folder: str, salts=SCAN_SALTS, lo: str = DAY_FROM,
                          hi: str = DAY_TO) -> DataFrame:
    """Count one range across salts twice: a union of per-salt filters built one after the
    other, and the union of the same per-salt SQL queries given as a list."""
    source = scan_table(spark, readings_source(folder))
    view = register_view(source, _view_name("readings"))
    sqls = [f"SELECT * FROM {view} WHERE salt = {int(s)} AND data_date >= '{lo}' AND data_date < '{hi}'"
            for s in salts]
    serial = serial_union([spark.sql(q) for q in sqls], source.schema, spark)
    listed = union_queries(spark, sqls, source.schema)
    both = (serial.select(F.lit(1).alias("s"), F.lit(0).alias("u"))
            .unionByName(listed.select(F.lit(0).alias("s"), F.lit(1).alias("u"))))
    return both.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("serial_count"),
                    F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("union_count"))


METER_RESALT_COPY_JOB_SQL = (f"SELECT {_SALT}::BIGINT AS salt, data_date, mp_id FROM meter_days "
                             f"UNION ALL SELECT salt, data_date, mp_id FROM meter_days")


def meter_resalt_copy_job(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Insert the re-salted source rows into an empty output table through SQL, then append
    every source row unchanged, and read the output table back."""
    source = scan_table(spark, readings_source(folder))
    output = readings_table(new_run_dir(spark, "resalt-copy") + "/readings")
    create_empty_table(spark, output)
    source_view = register_view(source, _view_name("source"))
    register_view(scan_table(spark, output), _view_name("output"))
    fn = register_salt_hash(spark)
    insert_by_position(spark.sql(f"SELECT {fn}(concat_ws('-', data_date, mp_id), {buckets}), data_date, mp_id "
                                 f"FROM {source_view}"), output)
    write_table(spark.sql(f"SELECT * FROM {source_view}"), output, mode="append")
    return scan_table(spark, output)


METER_HISTORY_LOOKUP_SQL = (
    f"SELECT * FROM meter_days WHERE mp_id = 2900000017 AND {duckdb_valid_day('data_date')} "
    f"AND data_date >= '2020-07-01' AND data_date < '2020-08-01' AND salt = {_SALT}")


def _days(lo: str, hi: str) -> list[str]:
    start, end = dt.date.fromisoformat(lo), dt.date.fromisoformat(hi)
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days)]


def meter_history_lookup(spark: SparkSession, folder: str, mp_id: int = 2900000017, lo: str = "2020-07-01",
                         hi: str = "2020-08-01", buckets: int = BUCKETS) -> DataFrame:
    """One meter's readings for ``[lo, hi)`` fetched by key: each valid day of the range
    names one key ``day-mp_id``, and only that key's hash salt is read for the day."""
    days = _days(lo, hi)
    keys = spark.createDataFrame([(d,) for d in days], "data_date string").select(
        "data_date", salt_of(key_text(F.col("data_date"), F.lit(mp_id)), buckets).cast("bigint").alias("salt"))
    wanted = [(r["salt"], r["data_date"]) for r in keys.collect()]
    readings = _readings(spark, folder)
    cond = (F.col("mp_id") == F.lit(mp_id)) & F.col("data_date").isin(days) \
        & F.col("salt").isin(sorted({s for s, _ in wanted}))
    exact = F.lit(False)
    for salt, day in wanted:
        exact = exact | ((F.col("salt") == F.lit(salt)) & (F.col("data_date") == F.lit(day)))
    return readings.where(cond & exact)


# ---- quality -------------------------------------------------------------------------------

DAILY_ROW_COUNTS_SQL = "SELECT data_date, count(*) AS row_count FROM meter_days GROUP BY data_date"


def daily_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per date text, duplicates and stale copies included."""
    return rows_per_day(_readings(spark, folder))


TABLE_DEDUP_SQL = "SELECT DISTINCT * FROM meter_days"


def table_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The readings without exact duplicate rows, written as a new table version."""
    target = readings_table(new_run_dir(spark, "dedup") + "/readings-v1", full=True)
    write_table(drop_exact_duplicates(_readings(spark, folder)), target, mode="errorifexists")
    return scan_table(spark, target)


DATE_TEXT_VALIDATION_SQL = (
    f"SELECT salt, data_date, mp_id, CASE WHEN data_date IS NULL THEN 'null_date' ELSE 'bad_format' END AS reason "
    f"FROM meter_days WHERE NOT {duckdb_valid_day('data_date')}")


def date_text_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose date text is not a valid day, written to a quarantine table."""
    bad = invalid_dates(_readings(spark, folder)).select("salt", "data_date", "mp_id", "reason")
    path = new_run_dir(spark, "date-validation") + "/quarantine"
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---- merging changes -------------------------------------------------------------------------

TABLE_UPSERT_SQL = """
WITH ch AS (
  SELECT salt, data_date, mp_id, energy_kwh, seq FROM meter_day_changes
  QUALIFY row_number() OVER (PARTITION BY salt, data_date, mp_id ORDER BY seq DESC) = 1),
old AS (
  SELECT * FROM meter_days m
  WHERE salt IS NOT NULL AND data_date IS NOT NULL AND mp_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ch WHERE ch.salt = m.salt AND ch.data_date = m.data_date AND ch.mp_id = m.mp_id)),
keep AS (
  SELECT salt, data_date, mp_id, energy_kwh, NULL::BIGINT AS seq FROM old
  QUALIFY row_number() OVER (PARTITION BY salt, data_date, mp_id
                             ORDER BY updated_at DESC NULLS LAST, energy_kwh DESC NULLS LAST) = 1)
SELECT * FROM ch UNION ALL SELECT * FROM keep
"""


def table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the readings table (latest seq per key wins, unchanged
    keys keep their latest stored row), written as a new salt-partitioned version beside
    a quarantine of null-key rows."""
    run = new_run_dir(spark, "upsert")
    merged, quarantine = upsert_readings(_readings(spark, folder), _changes(spark, folder))
    quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    target = KeyedTable(f"{run}/readings-v1", merged.schema, keys=READING_KEY, partition_column="salt")
    write_table(merged, target, mode="errorifexists")
    return scan_table(spark, target)


def _reading_store(root: str) -> DeltaStore:
    return DeltaStore(root, list(READING_KEY), stored_reading_order(), partition_by="salt")


INCREMENTAL_UPSERT_ROUNDS_SQL = TABLE_UPSERT_SQL

# Rounds between full rewrites of the versioned table; in between, a round commits only a
# pointer to its day of changes, which readers merge.
COMPACT_EVERY = 64
LAST_ROUND_DAY = "9999-12-31"


def apply_daily_rounds(spark: SparkSession, old: DataFrame, changes: DataFrame, root: str,
                       compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Merge ``changes`` into ``old`` one ``changed_at`` day per round, committing one table
    version per round under ``root``; a re-run resumes at the first uncommitted round.

    The changes are laid out once by change day (in the merge layout), so round ``k``'s
    version is the previous version plus exactly day ``k``'s partition as a delta; every
    ``compact_every`` rounds the merged table is rewritten as a new base, which bounds how
    many deltas a reader merges. The pointer versions between two compactions are
    committed with one write before the compaction, so a stop loses at most those
    pointers, which the re-run commits again. Highest seq wins across rounds, so the
    result equals the one-step upsert.
    """
    store = _reading_store(f"{root}/table")
    staged_path = f"{root}/changes-by-day"
    if store.last_version(spark) is None:
        ts_type = old.schema["updated_at"].dataType.simpleString()
        old.where(null_key(READING_KEY)).withColumn("reason", F.lit("null_key")) \
            .write.mode("overwrite").parquet(f"{root}/quarantine")
        # A change without a time is applied in a last round rather than dropped.
        change_day = F.coalesce(F.to_date("changed_at"), F.lit(LAST_ROUND_DAY).cast("date"))
        staged = (changes.withColumn("change_day", change_day)
                  .select(*READING_KEY, "energy_kwh", "seq", F.lit(None).cast(ts_type).alias("updated_at"),
                          "change_day"))
        (staged.hint("rebalance", "change_day").sortWithinPartitions("change_day", *READING_KEY)
         .write.mode("overwrite").partitionBy("change_day").parquet(staged_path))
        store.write_base(reduce_stored_readings(old.where(~null_key(READING_KEY))), 0)
    days = [r["change_day"] for r in
            spark.read.parquet(staged_path).select("change_day").distinct().orderBy("change_day").collect()]
    done = store.last_version(spark) or 0
    pending: list[tuple[int, str]] = []
    for round_no, day in enumerate(days, start=1):
        if round_no <= done:
            continue
        day_path = f"{staged_path}/change_day={day.isoformat()}"
        if round_no % compact_every == 0:
            store.commit_delta_paths(spark, pending)
            pending = []
            merged = store.read(spark).unionByName(spark.read.parquet(day_path))
            store.write_base(merged, round_no, reduced=False)
        else:
            pending.append((round_no, day_path))
    store.commit_delta_paths(spark, pending)
    return store.read(spark).select(*READING_KEY, "energy_kwh", "seq")


def incremental_upsert_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed applied in daily rounds; equal to the one-step upsert."""
    return apply_daily_rounds(spark, _readings(spark, folder), _changes(spark, folder),
                              new_run_dir(spark, "daily-rounds"))


METER_CHANGE_MERGE_JOB_SQL = f"""
WITH good AS (
  SELECT * FROM meter_day_changes
  WHERE {duckdb_valid_day('data_date')} AND salt = {_SALT}),
ch AS (
  SELECT salt, data_date, mp_id, energy_kwh, seq FROM good
  QUALIFY row_number() OVER (PARTITION BY salt, data_date, mp_id ORDER BY seq DESC) = 1),
old AS (
  SELECT * FROM meter_days m
  WHERE salt IS NOT NULL AND data_date IS NOT NULL AND mp_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ch WHERE ch.salt = m.salt AND ch.data_date = m.data_date AND ch.mp_id = m.mp_id)),
keep AS (
  SELECT salt, data_date, mp_id, energy_kwh, NULL::BIGINT AS seq FROM old
  QUALIFY row_number() OVER (PARTITION BY salt, data_date, mp_id
                             ORDER BY updated_at DESC NULLS LAST, energy_kwh DESC NULLS LAST) = 1)
SELECT * FROM ch UNION ALL SELECT * FROM keep
"""


def change_problem(buckets: int = BUCKETS):
    """Why a change is bad, or null when it is good: ``bad_date`` (not an exact calendar
    day) or ``wrong_salt`` (salt differs from the key's hash salt)."""
    expected = salt_of(key_text("data_date", "mp_id"), buckets).cast("bigint")
    return (F.when(~is_valid_day(F.col("data_date")), F.lit("bad_date"))
            .when(~F.col("salt").eqNullSafe(expected), F.lit("wrong_salt")))


def validate_changes(changes: DataFrame, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Split a change feed into ``(good, bad)``; bad rows carry a ``reason``."""
    checked = changes.withColumn("reason", change_problem(buckets))
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def merge_changes_job(spark: SparkSession, old: DataFrame, changes: DataFrame, root: str,
                      buckets: int = BUCKETS, night: int = 1) -> DataFrame:
    """Nightly merge: quarantine bad changes, upsert the rest and commit the result as version
    ``night`` of the table under ``root``. The first night starts from ``old``; later nights
    pass the next feed and a higher number, and start from the stored table. A re-run of a
    night finds its committed version (or redoes the uncommitted work) and changes nothing.

    The quarantine pass and the merge each evaluate the checks over the feed. Only the few
    bad rows are written; staging the whole checked feed once took about as long and would
    write every change again.
    """
    store = _reading_store(f"{root}/table")
    if store.is_committed(spark, night):
        return store.read(spark).select(*READING_KEY, "energy_kwh", "seq")
    good, bad = validate_changes(changes, buckets)
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/changes" + (f"-{night}" if night > 1 else ""))
    if store.last_version(spark) is not None:
        store.write_delta(changes_for_merge(good, "timestamp_ntz"), night)
    else:
        merged, null_keys = upsert_readings(old, good)
        null_keys.write.mode("overwrite").parquet(f"{root}/quarantine/readings")
        store.write_base(merged.withColumn("updated_at", F.lit(None).cast("timestamp_ntz")), night)
    return store.read(spark).select(*READING_KEY, "energy_kwh", "seq")


def meter_change_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the change feed, quarantine bad changes and upsert the rest (restartable)."""
    return merge_changes_job(spark, _readings(spark, folder), _changes(spark, folder),
                             new_run_dir(spark, "change-merge"))


TABLE_REPLACE_RANGE_SQL = f"""
SELECT * FROM meter_days WHERE data_date IS NULL OR NOT ({_DAY})
UNION ALL
SELECT salt, data_date, mp_id, energy_kwh, changed_at AS updated_at FROM meter_day_changes WHERE {_DAY}
QUALIFY row_number() OVER (PARTITION BY salt, data_date, mp_id ORDER BY seq DESC) = 1
"""


def replace_range(spark: SparkSession, table: DataFrame, changes: DataFrame, lo: str, hi: str,
                  out_path: str) -> DataFrame:
    """The table with its ``[lo, hi)`` date range replaced by the latest change per key in
    that range. Only the replacement rows are written (to ``out_path``); rows outside the
    range are read from the existing table through a pushed-down range filter."""
    inside = in_text_range(F.col("data_date"), lo, hi)
    latest = reduce_changes(changes.where(inside), extra=("changed_at",))
    replacement = latest.select(*READING_KEY, "energy_kwh", F.col("changed_at").alias("updated_at"))
    write_table(replacement, readings_table(out_path, full=True), mode="errorifexists")
    kept = table.where(F.col("data_date").isNull() | ~inside)
    return kept.unionByName(scan_table(spark, readings_table(out_path, full=True)))


def table_replace_range(spark: SparkSession, folder: str, lo: str = DAY_FROM, hi: str = DAY_TO) -> DataFrame:
    """Replace one day of the readings with the latest changes of that day."""
    return replace_range(spark, _readings(spark, folder), _changes(spark, folder), lo, hi,
                         new_run_dir(spark, "replace-range") + "/replaced")


STREAM_CHANGES_TO_TABLE_SQL = TABLE_UPSERT_SQL


def stream_changes_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed read as a stream and merged into the readings table batch by batch."""
    run = new_run_dir(spark, "changes-stream")
    stream = stream_table(spark, folder, "meter_day_changes", CHANGES_SCHEMA)
    return apply_changes_stream(stream, _readings(spark, folder), f"{run}/table", f"{run}/checkpoint",
                                f"{run}/quarantine")


STREAM_LATE_CHANGE_WATERMARK_SQL = """
WITH c AS (
  SELECT DISTINCT seq, changed_at, CASE WHEN regexp_full_match(left(data_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
                                        THEN TRY_CAST(replace(left(data_date, 10), '/', '-') AS DATE) END AS data_day
  FROM meter_day_changes)
SELECT data_day, count(*) FILTER (data_day IS NULL OR data_day >= changed_at - INTERVAL 40 DAY) AS change_count,
       count(*) FILTER (data_day < changed_at - INTERVAL 40 DAY) AS dropped_count
FROM c GROUP BY data_day
"""


def stream_late_change_watermark(spark: SparkSession, folder: str, most_days_late: int = 40) -> DataFrame:
    """Streamed changes per data day: those accepted, and those more than ``most_days_late`` days late."""
    run = new_run_dir(spark, "late-changes")
    stream = stream_table(spark, folder, "meter_day_changes", CHANGES_SCHEMA)
    return lateness_counts_stream(stream, most_days_late, f"{run}/out", f"{run}/checkpoint")


# ---- reports -------------------------------------------------------------------------------

HOT_METER_REPORT_SQL = """
SELECT mp_id, change_count, change_count / (SELECT count(*) FROM meter_day_changes)::DOUBLE AS share, rank::INT AS rank
FROM (SELECT mp_id, count(*) AS change_count, row_number() OVER (ORDER BY count(*) DESC, mp_id) AS rank
      FROM meter_day_changes GROUP BY mp_id)
WHERE rank <= 10
"""


def hot_meter_report(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` meters with the most change rows, with their share of all rows and rank."""
    return top_items(_changes(spark, folder).select("mp_id"), "mp_id", k)


def approx_meters_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct meters changed per date text (mergeable sketches, < 1% error)."""
    return distinct_estimate(_changes(spark, folder), "data_date", "mp_id", "meters_estimate")


def approx_heavy_meters(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Meters holding at least ``min_share`` of the change rows, with their counts."""
    return heavy_hitters(_changes(spark, folder).select("mp_id"), "mp_id", min_share)


# ---- load-spreading and lateness reports ----------------------------------------------------

SALT_BUCKET_BALANCE_SQL = """
SELECT salt, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM meter_days)::DOUBLE AS share,
       count(*) / ((SELECT count(*) FROM meter_days)::DOUBLE / (SELECT count(DISTINCT salt) FROM meter_days)) AS skew_ratio
FROM meter_days GROUP BY salt
"""


def salt_bucket_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored salt, each bucket's share of the table and its ratio to the mean
    bucket: how evenly the salt spreads the load (stale salts show up as heavy buckets)."""
    readings = _readings(spark, folder).select("salt")
    counts = readings.groupBy("salt").agg(F.count(F.lit(1)).alias("row_count"))
    total = readings.agg(F.count(F.lit(1)).cast("double")).scalar()
    buckets = readings.agg(F.count_distinct("salt").cast("double")).scalar()
    return counts.select("salt", "row_count", (F.col("row_count") / total).alias("share"),
                         (F.col("row_count") / (total / buckets)).alias("skew_ratio"))


# Arrival delay buckets in days after the reading's day, as (label, first day, last day).
DELAY_BUCKETS = (("0-1", 0, 1), ("2-6", 2, 6), ("7-13", 7, 13), ("14-27", 14, 27), ("28+", 28, None))

LATE_CHANGE_REPORT_SQL = f"""
WITH c AS (
  SELECT coalesce(lower(trim(source)), 'unknown') AS source,
         CASE WHEN {duckdb_valid_day('data_date')}
              THEN datediff('day', try_strptime(data_date, '%Y-%m-%d'), changed_at::DATE) END AS delay_days
  FROM meter_day_changes)
SELECT source,
       CASE WHEN delay_days IS NULL THEN 'no valid day' WHEN delay_days < 0 THEN 'early' WHEN delay_days <= 1 THEN '0-1' WHEN delay_days <= 6 THEN '2-6'
            WHEN delay_days <= 13 THEN '7-13' WHEN delay_days <= 27 THEN '14-27' ELSE '28+' END AS delay_bucket,
       count(*) AS change_count, max(delay_days)::INTEGER AS max_delay_days
FROM c GROUP BY 1, 2
"""


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Changes per source (case and spaces normalised, null as 'unknown') and arrival delay
    bucket, with the longest delay: how far back a nightly merge has to reach. Changes
    whose date is not a valid day have no delay and a bucket of their own; redelivered
    copies count as arrivals."""
    changes = _changes(spark, folder)
    day = F.try_to_date(F.col("data_date"), "yyyy-MM-dd")
    delay = F.when(is_valid_day(F.col("data_date")), F.datediff(F.to_date("changed_at"), day))
    bucket = F.when(delay.isNull(), F.lit("no valid day")).when(delay < 0, F.lit("early"))
    for label, _, last in DELAY_BUCKETS:
        bucket = bucket.when(delay <= last, F.lit(label)) if last is not None else bucket.otherwise(F.lit(label))
    source = F.coalesce(F.lower(F.trim("source")), F.lit("unknown"))
    return (changes.select(source.alias("source"), bucket.alias("delay_bucket"), delay.alias("delay_days"))
            .groupBy("source", "delay_bucket")
            .agg(F.count(F.lit(1)).alias("change_count"), F.max("delay_days").alias("max_delay_days")))
