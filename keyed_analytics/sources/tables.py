"""Keyed tables: a path, a declared catalog and a partition column, read and written by Spark.

A catalog is JSON of the form ``{"columns": {name: {"type": T}}}``; its column order is the
table's column order, whatever order the storage format keeps (a partition column is read
last by Parquet, so every scan re-selects the catalog order).

Writes are clustered: rows are rebalanced on the partition column (adaptive execution
splits a hot salt over several tasks and merges small ones) and sorted by the key columns,
so each task writes few files and each file holds sorted key ranges that Parquet
statistics can skip.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, BooleanType, DoubleType, LongType, StringType, StructField, StructType,
)

# Catalog type names and the Spark types they are read as; integers are read as 64-bit.
CATALOG_TYPES = {
    "INTEGER": LongType(),
    "LONG": LongType(),
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "BINARY": BinaryType(),
}


def catalog_schema(catalog: str | dict) -> StructType:
    """The StructType a JSON catalog declares, in document order."""
    doc = json.loads(catalog) if isinstance(catalog, str) else catalog
    fields = []
    for name, spec in doc["columns"].items():
        type_name = spec["type"].upper()
        if type_name not in CATALOG_TYPES:
            raise ValueError(f"unsupported catalog type {spec['type']!r} for column {name!r}")
        fields.append(StructField(name, CATALOG_TYPES[type_name], True))
    return StructType(fields)


@dataclass(frozen=True)
class KeyedTable:
    """Where a keyed table lives and what it holds."""

    path: str
    schema: StructType
    keys: tuple[str, ...] = ()
    partition_column: str | None = "salt"
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)


def scan_table(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Read the table with its declared schema, columns in catalog order."""
    reader = spark.read.format(table.format).options(**table.options).schema(table.schema)
    return reader.load(table.path).select(*table.columns)


def write_table(df: DataFrame, table: KeyedTable, mode: str = "append") -> None:
    """Write ``df`` (matched to the catalog by column name) under a save mode."""
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in table.schema.fields])
    if table.partition_column:
        out = out.hint("rebalance", table.partition_column)
        order = [table.partition_column] + [k for k in table.keys if k != table.partition_column]
        out = out.sortWithinPartitions(*order)
    writer = out.write.format(table.format).options(**table.options).mode(mode)
    if table.partition_column:
        writer = writer.partitionBy(table.partition_column)
    writer.save(table.path)


def create_empty_table(spark: SparkSession, table: KeyedTable) -> None:
    """Create the table with no rows, so that scans of it return an empty typed result."""
    write_table(spark.createDataFrame([], table.schema), table, mode="overwrite")


def stored_view(spark: SparkSession, table: KeyedTable, name: str) -> str:
    """Name the stored table as a view that ``INSERT INTO`` can write to.

    The view has the columns in the order the storage keeps them, a partition column last. Spark
    learns the partitioning from what is stored, so a partitioned table must not be empty;
    ``insert_by_position`` fills one that is.
    """
    stored = spark.read.format(table.format).options(**table.options).schema(table.schema).load(table.path)
    if table.partition_column and stored.isEmpty():
        raise ValueError(f"{table.path} is empty, so its partitioning by {table.partition_column} is not known yet")
    stored.createTempView(name)
    return name


def insert_into(spark: SparkSession, view: str, query: str, table: KeyedTable) -> None:
    """Run ``INSERT INTO view`` with the rows of the SQL text ``query``.

    Column ``i`` of the query goes to catalog column ``i`` of ``table`` whatever it is called and
    wherever the storage keeps it; an int salt widens to bigint. Rows are clustered as in ``write_table``.
    """
    names = ", ".join(f"`{c}`" for c in table.columns)
    cluster, order = "", list(table.keys)
    if table.partition_column:
        cluster = f"/*+ REBALANCE(`{table.partition_column}`) */"
        order = [table.partition_column] + [k for k in order if k != table.partition_column]
    sort = " SORT BY " + ", ".join(f"`{c}`" for c in order) if order else ""
    spark.sql(f"INSERT INTO `{view}` BY NAME SELECT {cluster} * FROM ({query}) AS inserted({names}){sort}")


def insert_by_position(query_result: DataFrame, table: KeyedTable) -> None:
    """Append a query's result, matching its columns to the catalog by position.

    Column ``i`` of the result goes to catalog column ``i`` whatever it is called, and is
    cast to that column's type (an int salt widens to bigint).
    """
    if len(query_result.columns) != len(table.columns):
        raise ValueError(f"insert has {len(query_result.columns)} columns, table has {len(table.columns)}")
    write_table(query_result.toDF(*table.columns), table, mode="append")


def register_view(df: DataFrame, name: str) -> str:
    """Name ``df`` as a temporary view; an existing name raises instead of being replaced."""
    df.createTempView(name)
    return name
