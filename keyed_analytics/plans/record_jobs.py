"""Jobs over delimited person lines (``person_lines``): parse them into typed rows, store
the rows as keyed hash entries (``person:<name>`` with fields age and city), and read the
typed rows back through a declared view.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from keyed_analytics.operators.records import (
    KEY_JOIN, entries_to_rows, latest_row_per_key, parse_delimited, rows_to_entries,
)
from keyed_analytics.plans.inputs import load
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.hashes import open_hashes, set_fields
from keyed_analytics.sources.tables import register_view

# The person record: schema, separator, table name, key column and database.
PERSON_SCHEMA = StructType([StructField("name", StringType(), True), StructField("age", IntegerType(), True),
                            StructField("city", StringType(), True)])
SEPARATOR = " "
TABLE = "person"
KEY_COLUMN = "name"
STORE_DB = 3

_GOOD_LINES = """
WITH parts AS (SELECT line_id, string_split(rtrim(line, ' '), ' ') AS f FROM person_lines)
SELECT line_id, f[1] AS name, TRY_CAST(f[2] AS INTEGER) AS age, f[3] AS city FROM parts
WHERE len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
"""
_WINNERS = f"SELECT * FROM ({_GOOD_LINES}) QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_id DESC) = 1"


def _view(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _parsed(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Good lines as typed rows; bad lines are written to ``run/quarantine`` with a reason."""
    good, bad = parse_delimited(load(spark, folder, "person_lines"), PERSON_SCHEMA, SEPARATOR)
    bad.write.mode("errorifexists").parquet(f"{run}/quarantine")
    return good


def write_keyed_rows(spark: SparkSession, rows: DataFrame, root: str, table: str = TABLE, key_column: str = KEY_COLUMN,
                     db: int = STORE_DB) -> None:
    """Store typed rows, one per key, as hashes ``table:keyvalue`` in the store under ``root``.

    Rows already stored under other keys stay; those under the same keys take the new values.
    """
    set_fields(spark, open_hashes(root), rows_to_entries(rows, table, key_column).withColumn("db", F.lit(db)))


def stored_entries(spark: SparkSession, root: str, table: str = TABLE, db: int = STORE_DB) -> DataFrame:
    """The entries ``(key, field, value)`` that the store holds for ``table``."""
    held = open_hashes(root).read(spark)
    return held.where((F.col("db") == db) & F.col("key").startswith(table + KEY_JOIN)).select("key", "field", "value")


def _store_people(spark: SparkSession, people: DataFrame, run: str) -> DataFrame:
    """Write the row with the highest line id of each name to a store; returns the stored entries."""
    write_keyed_rows(spark, latest_row_per_key(people, KEY_COLUMN, "line_id").drop("line_id"), f"{run}/hashes")
    return stored_entries(spark, f"{run}/hashes")


PARSE_DELIMITED_SQL = _GOOD_LINES


def parse_person_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Good person lines as typed rows ``(line_id, name, age, city)``, registered as a view;
    malformed lines are quarantined with a reason."""
    good = _parsed(spark, folder, new_run_dir(spark, "person-lines"))
    return spark.table(register_view(good, _view("person_list")))


EXTERNAL_VIEW_SQL = f"SELECT name, age, city FROM ({_GOOD_LINES})"


def external_view(spark: SparkSession, folder: str) -> DataFrame:
    """Store the parsed person rows, declare a typed view over the stored files and read it."""
    run = new_run_dir(spark, "person-view")
    _parsed(spark, folder, run).drop("line_id").write.mode("errorifexists").parquet(f"{run}/rows")
    view = _view("person")
    spark.sql(f"CREATE TEMPORARY VIEW {view} (name STRING, age INT, city STRING) "
              f"USING parquet OPTIONS (path '{run}/rows')")
    return spark.sql(f"SELECT * FROM {view}")


KEYED_ROWS_WRITE_SQL = f"""
WITH w AS ({_WINNERS})
SELECT 'person:' || name AS key, 'age' AS field, age::VARCHAR AS value FROM w
UNION ALL SELECT 'person:' || name, 'city', city FROM w
"""


def keyed_rows_write(spark: SparkSession, folder: str) -> DataFrame:
    """The hash entries stored for the person rows: two per name (age and city)."""
    run = new_run_dir(spark, "person-entries")
    return _store_people(spark, _parsed(spark, folder, run), run)


KEYED_ROWS_READ_SQL = f"SELECT name, age, city FROM ({_WINNERS})"


def keyed_rows_read(spark: SparkSession, folder: str) -> DataFrame:
    """Typed person rows rebuilt from the stored hash entries."""
    run = new_run_dir(spark, "person-rows")
    return entries_to_rows(_store_people(spark, _parsed(spark, folder, run), run), TABLE, PERSON_SCHEMA, KEY_COLUMN)


PERSON_RECORDS_JOB_SQL = KEYED_ROWS_READ_SQL


def person_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse lines (quarantining bad ones), register the rows as a view, store them keyed by
    name, and read the typed rows back through a view declared with the person schema."""
    run = new_run_dir(spark, "person-records")
    parsed = _parsed(spark, folder, run)
    person_list = register_view(parsed, _view("person_list"))
    typed = entries_to_rows(_store_people(spark, spark.table(person_list), run), TABLE, PERSON_SCHEMA, KEY_COLUMN)
    person = register_view(typed, _view(TABLE))
    return spark.sql(f"SELECT name, age, city FROM {person}")
