"""Topics: append-only folders of record files, read as tables or as streams.

Producers append batches; nothing is deduplicated or ordered. Consumers read the folder as
a Structured Streaming source with a declared schema, and a consumer's progress (its
subscription) is the streaming query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Files that one micro-batch takes from a stored table.
FILES_PER_BATCH = 200


def append_to_topic(df: DataFrame, topic_path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append one batch of records to the topic; ``options`` go to the connector ``fmt``."""
    df.write.format(fmt).options(**(options or {})).mode("append").save(topic_path)


def read_topic(spark: SparkSession, topic_path: str, schema: StructType, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Everything the topic holds, as a batch DataFrame."""
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(topic_path)


def stream_topic(spark: SparkSession, topic_path: str, schema: StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """The topic as an unbounded stream with a declared schema.

    ``max_files_per_trigger`` bounds the size of each micro-batch; ``options`` go to the connector ``fmt``.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(topic_path)


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The stored table ``name`` of ``folder`` as a stream, be it one file or a folder of part files.

    A stream reads a path without wildcards as a folder; the pattern matches the table's name alone.
    """
    return stream_topic(spark, f"{folder.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger=max_files_per_trigger)
