"""Reading the input tables of a folder, and the schemas and catalogs they are read with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from keyed_analytics.sources.tables import KeyedTable, catalog_schema

# The readings table's catalog: its key columns in key order.
READINGS_CATALOG = '{"columns": {"salt": {"type": "INTEGER"}, "data_date": {"type": "STRING"}, "mp_id": {"type": "INTEGER"}}}'



def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, data_type, True) for name, data_type in fields])


READINGS_SCHEMA = _schema(("salt", LongType()), ("data_date", StringType()), ("mp_id", LongType()),
                          ("energy_kwh", DoubleType()), ("updated_at", TimestampNTZType()))
CHANGES_SCHEMA = _schema(("salt", LongType()), ("data_date", StringType()), ("mp_id", LongType()),
                         ("energy_kwh", DoubleType()), ("seq", LongType()), ("changed_at", TimestampNTZType()),
                         ("source", StringType()))
TOPIC_SCHEMA = _schema(("id", StringType()), ("name", StringType()), ("msg", StringType()),
                       ("shard_id", StringType()), ("record_seq", LongType()), ("system_time", TimestampNTZType()))

READING_KEY = ("salt", "data_date", "mp_id")

# Attributes of meters are hashes of this database; their keys are this text and the meter id.
METER_DB = 2
METER_KEY = "meter:"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """One input table, with a declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def readings_source(folder: str) -> KeyedTable:
    """The stored readings file as a keyed table read through the readings catalog."""
    return KeyedTable(table_path(folder, "meter_days"), catalog_schema(READINGS_CATALOG), keys=READING_KEY,
                      partition_column=None)


def readings_table(path: str, full: bool = False) -> KeyedTable:
    """A salt-partitioned readings table at ``path``: key columns only, or all five."""
    schema = READINGS_SCHEMA if full else catalog_schema(READINGS_CATALOG)
    return KeyedTable(path, schema, keys=READING_KEY, partition_column="salt")
