"""Running topic consumers to a sink.

A consumer's progress is its checkpoint folder: one folder per topic and subscription.
Restarting a query on the same folder continues after the last committed micro-batch,
and a new subscription (a new folder) starts from the beginning of the topic.

Every sink here is exactly-once under retries: the file sink commits through its own
metadata log, and ``foreachBatch`` outputs overwrite one folder per batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

# Trigger settings: drain what is there now, or one micro-batch per second until stopped.
AVAILABLE_NOW = {"availableNow": True}
EVERY_SECOND = {"processingTime": "1 second"}


def run_stream(writer: DataStreamWriter, trigger: dict | None = None) -> None:
    """Start the query and return once it has consumed every record available at start.

    An ``availableNow`` query stops by itself; a timed query is drained and then stopped.
    """
    trigger = trigger or AVAILABLE_NOW
    query = writer.trigger(**trigger).start()
    try:
        if trigger.get("availableNow") or trigger.get("once"):
            query.awaitTermination()
        else:
            query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error


def stream_to_files(stream: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None,
                    fmt: str = "parquet") -> None:
    """Append the stream's records to a file sink (exactly once) and return when caught up."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink_path))
    run_stream(writer, trigger)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch-{batch_id:012d}"


def read_batch_outputs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Everything written by per-batch outputs under ``root`` (empty when no batch ran)."""
    try:
        return spark.read.schema(schema).parquet(f"{root}/batch-*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def foreach_batch_outputs(stream: DataFrame, outputs: Callable[[DataFrame, int], dict[str, DataFrame]],
                          root: str, checkpoint: str, trigger: dict | None = None,
                          output_mode: str = "append") -> None:
    """Write the named DataFrames ``outputs(batch, batch_id)`` returns, one folder per batch.

    A retried batch overwrites its own folders, so each batch is reported once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        produced = outputs(batch, batch_id)
        if len(produced) > 1:
            batch.persist()
        try:
            for name, df in produced.items():
                df.write.mode("overwrite").parquet(batch_folder(f"{root}/{name}", batch_id))
        finally:
            if len(produced) > 1:
                batch.unpersist()

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    run_stream(writer, trigger)


BATCH_COUNT_SCHEMA = "batch_id bigint, row_count bigint"


def count_micro_batches(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Count the records of every micro-batch; returns ``(batch_id, row_count)`` per batch."""
    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        counted = batch.agg(F.count(F.lit(1)).alias("row_count"))
        return {"counts": counted.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "row_count")}

    foreach_batch_outputs(stream, outputs, out_root, checkpoint, trigger or EVERY_SECOND)
    return read_batch_outputs(stream.sparkSession, f"{out_root}/counts", BATCH_COUNT_SCHEMA)
