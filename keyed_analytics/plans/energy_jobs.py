"""Jobs for billing and service desks: complete series, energy by tariff, revisions, audits and cached readings.

They read the stored table of daily readings (``meter_days``), its change feed
(``meter_day_changes``) and the attributes that the key-value store keeps for each meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_analytics.operators.collections import hash_columns, hash_store
from keyed_analytics.operators.readings import (
    corrected_bills, daily_readings, day_of, filled_series, newest_readings, plausibility, reading_revisions, unmatched_readings,
)
from keyed_analytics.plans.inputs import CHANGES_SCHEMA, METER_DB, METER_KEY, READINGS_SCHEMA, load
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.hashes import open_hashes, set_fields

# One reading per meter and day, as ``daily_readings`` settles it.
_DASHED = "CASE WHEN regexp_full_match(left(data_date, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN replace(left(data_date, 10), '/', '-') ELSE left(data_date, 10) END"
_DAY = f"CASE WHEN regexp_full_match({_DASHED}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({_DASHED} AS DATE) END"
DAILY_SQL = f"""
SELECT mp_id, day, energy_kwh FROM (SELECT *, {_DAY} AS day FROM meter_days)
WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mp_id, day ORDER BY updated_at DESC NULLS LAST, energy_kwh DESC NULLS LAST) = 1
"""
_FIELDS = (f"SELECT key, field, value FROM hash_ops WHERE db = {METER_DB} "
           "QUALIFY row_number() OVER (PARTITION BY key, field ORDER BY seq DESC) = 1")


def _daily(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """The readings of ``folder``; rows without a real date are written to ``run/quarantine``."""
    readings, bad = daily_readings(load(spark, folder, "meter_days", READINGS_SCHEMA))
    bad.write.parquet(f"{run}/quarantine")
    return readings


METER_SERIES_FILL_JOB_SQL = f"""
WITH known AS (SELECT * FROM ({DAILY_SQL}) WHERE energy_kwh IS NOT NULL),
spans AS (SELECT mp_id, day, energy_kwh, lead(day) OVER w AS later, lead(energy_kwh) OVER w AS later_kwh FROM known
          WINDOW w AS (PARTITION BY mp_id ORDER BY day)),
days AS (SELECT *, unnest(range(0, coalesce(later - day, 1))) AS i FROM spans)
SELECT mp_id, (day + i::INTEGER)::DATE AS day,
       CASE WHEN i = 0 THEN energy_kwh ELSE energy_kwh + (later_kwh - energy_kwh) * i / (later - day) END AS energy_kwh, i > 0 AS estimated
FROM days
"""


def meter_series_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every meter's daily series without gaps, missing days estimated from the readings around them."""
    return filled_series(_daily(spark, folder, new_run_dir(spark, "series-fill")))


TARIFF_ENERGY_JOB_SQL = f"""
SELECT strftime(day, '%Y-%m') AS month, value AS tariff, count(DISTINCT mp_id) AS meter_count, count(*) AS reading_count,
       sum(energy_kwh) AS energy_kwh
FROM ({DAILY_SQL}) LEFT JOIN (SELECT * FROM ({_FIELDS}) WHERE field = 'tariff') ON key = '{METER_KEY}' || mp_id
WHERE energy_kwh IS NOT NULL GROUP BY 1, 2
"""


def tariff_energy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per month and tariff. Readings are added up by meter and month before tariffs are joined."""
    by_meter = (_daily(spark, folder, new_run_dir(spark, "tariff-energy")).where("energy_kwh IS NOT NULL")
                .groupBy("mp_id", F.date_format("day", "yyyy-MM").alias("month"))
                .agg(F.count("*").alias("readings"), F.sum("energy_kwh").alias("kwh"))
                .withColumn("key", F.concat(F.lit(METER_KEY), F.col("mp_id").cast("string"))))
    tariffs = hash_columns(hash_store(load(spark, folder, "hash_ops").where(F.col("field") == "tariff")), METER_DB, ["tariff"])
    return (by_meter.join(tariffs, "key", "left").groupBy("month", "tariff")
            .agg(F.count("*").alias("meter_count"), F.sum("readings").alias("reading_count"), F.sum("kwh").alias("energy_kwh")))


TABLE_FEED_AUDIT_JOB_SQL = """
WITH ch AS (SELECT * FROM meter_day_changes QUALIFY row_number() OVER (PARTITION BY salt, data_date, mp_id ORDER BY seq DESC) = 1),
held AS (SELECT * FROM meter_days QUALIFY row_number() OVER (PARTITION BY salt, data_date, mp_id
                                                              ORDER BY updated_at DESC NULLS LAST, energy_kwh DESC NULLS LAST) = 1)
SELECT ch.salt, ch.data_date, ch.mp_id, CASE WHEN held.mp_id IS NULL THEN 'missing' ELSE 'different' END AS finding,
       ch.energy_kwh AS expected_kwh, held.energy_kwh AS stored_kwh, ch.seq
FROM ch LEFT JOIN held ON ch.salt = held.salt AND ch.data_date = held.data_date AND ch.mp_id = held.mp_id
WHERE held.mp_id IS NULL OR ch.energy_kwh IS DISTINCT FROM held.energy_kwh
"""


def table_feed_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the change feed that the stored table lacks or holds with another value."""
    return unmatched_readings(load(spark, folder, "meter_days", READINGS_SCHEMA), load(spark, folder, "meter_day_changes", CHANGES_SCHEMA))


READING_REVISION_HISTORY_SQL = """
WITH once AS (SELECT DISTINCT * FROM meter_day_changes),
revised AS (SELECT * FROM once WINDOW w AS (PARTITION BY salt, data_date, mp_id ORDER BY seq)
            QUALIFY lag(seq) OVER w IS NULL OR energy_kwh IS DISTINCT FROM lag(energy_kwh) OVER w)
SELECT salt, data_date, mp_id, row_number() OVER w AS revision, energy_kwh, seq, changed_at, source, lead(seq) OVER w AS next_seq
FROM revised WINDOW w AS (PARTITION BY salt, data_date, mp_id ORDER BY seq)
"""


def reading_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value each reading has had, with the change that set it and the next one."""
    return reading_revisions(load(spark, folder, "meter_day_changes", CHANGES_SCHEMA))


METER_CACHE_REFRESH_JOB_SQL = f"""
WITH newest AS (SELECT * FROM ({DAILY_SQL}) WHERE energy_kwh IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY mp_id ORDER BY day DESC) = 1),
fields AS ({_FIELDS})
SELECT mp_id, strftime(day, '%Y-%m-%d') AS last_seen, energy_kwh AS last_kwh,
       (SELECT value FROM fields WHERE key = '{METER_KEY}' || mp_id AND field = 'fw') AS fw,
       (SELECT value FROM fields WHERE key = '{METER_KEY}' || mp_id AND field = 'tariff') AS tariff,
       (SELECT value FROM fields WHERE key = '{METER_KEY}' || mp_id AND field = 'phase') AS phase
FROM newest
"""


def refresh_meter_cache(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Set ``last_seen`` and ``last_kwh`` in the hashes of all meters with a reading, in the store under ``root``.

    Returns these meters as the store holds them afterwards. Their other fields, and all other
    hashes, stay as they are.
    """
    newest = newest_readings(readings).select("mp_id", F.concat(F.lit(METER_KEY), F.col("mp_id").cast("string")).alias("key"), "day", "energy_kwh")
    entry = F.explode(F.array(F.struct(F.lit("last_seen").alias("field"), F.col("day").cast("string").alias("value")),
                              F.struct(F.lit("last_kwh").alias("field"), F.col("energy_kwh").cast("string").alias("value"))))
    store = open_hashes(root)
    set_fields(spark, store, newest.select(F.lit(METER_DB).alias("db"), "key", entry.alias("_e")).select("db", "key", "_e.*"))
    held = hash_columns(store.read(spark), METER_DB, ["last_seen", "last_kwh", "fw", "tariff", "phase"])
    return newest.select("mp_id", "key").join(held, "key").select(
        "mp_id", "last_seen", F.col("last_kwh").cast("double").alias("last_kwh"), "fw", "tariff", "phase")


def meter_cache_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each meter's latest reading into its hash of an existing key-value store, and read the meters back."""
    run = new_run_dir(spark, "meter-cache")
    open_hashes(f"{run}/hashes").write_base(hash_store(load(spark, folder, "hash_ops"), keep_seq=True), 1)
    return refresh_meter_cache(spark, _daily(spark, folder, run), f"{run}/hashes")


READING_PLAUSIBILITY_JOB_SQL = f"""
WITH numbers AS (SELECT * REPLACE (CASE WHEN NOT isnan(energy_kwh) THEN energy_kwh END AS energy_kwh) FROM meter_days),
compared AS (SELECT *, median(energy_kwh) OVER (PARTITION BY mp_id ORDER BY day
                                                RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS baseline_kwh
             FROM ({DAILY_SQL.replace('FROM meter_days', 'FROM numbers')}) WHERE energy_kwh IS NOT NULL)
SELECT mp_id, day, energy_kwh, baseline_kwh,
       CASE WHEN energy_kwh < 0 THEN 'negative' WHEN baseline_kwh > 0 AND energy_kwh > 100 * baseline_kwh THEN 'too high' ELSE 'plausible' END AS verdict
FROM compared
"""


def reading_plausibility_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily reading beside the median of its meter's four weeks before, so that implausible values are caught before billing.

    Rows without a real date are stored apart. NaN counts as no reading.
    """
    rows = load(spark, folder, "meter_days", READINGS_SCHEMA)
    daily_readings(rows)[1].write.parquet(f"{new_run_dir(spark, 'plausibility')}/quarantine")
    numbers = rows.withColumn("energy_kwh", F.nanvl("energy_kwh", F.lit(None).cast("double")))
    return plausibility(daily_readings(numbers)[0])


BILL_CORRECTION_JOB_SQL = f"""
WITH dated AS (SELECT *, {_DAY} AS day FROM meter_day_changes),
days AS (SELECT mp_id, day, (arg_max({{'kwh': energy_kwh}}, seq)).kwh AS due,
                (arg_max({{'kwh': energy_kwh}}, seq) FILTER (WHERE changed_at < date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 4 DAYS)).kwh AS billed
         FROM dated WHERE day IS NOT NULL GROUP BY mp_id, day)
SELECT mp_id, strftime(day, '%Y-%m') AS month, sum(billed) AS billed_kwh, sum(due) AS current_kwh,
       count(*) FILTER (WHERE billed IS DISTINCT FROM due) AS days_changed
FROM days GROUP BY 1, 2 HAVING days_changed > 0
"""


def bill_correction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bills that late or corrected readings have changed since billing, with the energy billed and the energy due.

    Changes without a real date are stored apart.
    """
    dated = load(spark, folder, "meter_day_changes", CHANGES_SCHEMA).withColumn("day", day_of(F.col("data_date")))
    dated.where("day IS NULL").drop("day").write.parquet(f"{new_run_dir(spark, 'bill-correction')}/quarantine")
    return corrected_bills(dated.where("day IS NOT NULL"))
