"""Consumers that keep running on a topic until they are told to stop.

The caller passes the function that handles a record. It gets the record as one struct column
and returns what is to be delivered, or null for nothing, so it runs inside Spark's generated
code; a plain Python function can be wrapped with ``udf``. Delivered values are kept in a store with
one row for each id: records that a producer sends again, micro-batches that are repeated and restarts
deliver nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyed_analytics.operators.payloads import handled
from keyed_analytics.sources.versions import DeltaStore
from keyed_analytics.streaming.consume import EVERY_SECOND
from keyed_analytics.streaming.stateful import commit_batch


class Consumer:
    """A running consumer; leaving its ``with`` block stops it."""

    def __init__(self, query: StreamingQuery):
        self._query = query

    @property
    def running(self) -> bool:
        return self._query.isActive

    def catch_up(self) -> None:
        """Wait until every record that the topic holds now has been handled."""
        self._query.processAllAvailable()

    def wait(self, seconds: float | None = None) -> bool:
        """Wait until the consumer stops, at most ``seconds``; raises if it failed."""
        return self._query.awaitTermination(seconds) if seconds is not None else self._query.awaitTermination() is None

    def stop(self) -> None:
        """Stop after the current micro-batch; what it didn't finish is repeated by the next consumer of the subscription."""
        self._query.stop()
        error = self._query.exception()
        if error is not None:
            raise error

    def __enter__(self) -> Consumer:
        return self

    def __exit__(self, *error: object) -> None:
        if error[0] is None:
            self.stop()
        else:
            self._query.stop()


def delivered_store(root: str, id_col: str = "id", order_col: str = "record_seq") -> DeltaStore:
    """Where a consumer keeps what it delivered: for each id the record with the lowest ``order_col``."""
    return DeltaStore(root, [id_col], [-F.col(order_col)])


def start_consumer(topic: DataFrame, handle: Callable[[Column], Column], store: DeltaStore, checkpoint: str,
                   complete: Callable[[DataFrame], DataFrame] | None = None, id_col: str = "id",
                   order_col: str = "record_seq", trigger: dict | None = None) -> Consumer:
    """Start to consume the stream ``topic`` through the subscription that ``checkpoint`` holds.

    ``handle`` turns each record into a struct, whose fields are delivered beside ``id_col`` and
    ``order_col``. ``complete`` can add columns to a micro-batch of them, such as attributes from a
    stored table. By default there is one micro-batch a second; records appended while the
    consumer runs are in one of the next.
    """
    values = handled(topic, handle).where("handled IS NOT NULL").select(id_col, order_col, "handled.*")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        commit_batch(store, complete(batch) if complete else batch, batch_id + 1)

    return Consumer(values.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                    .foreachBatch(deliver).trigger(**(trigger or EVERY_SECOND)).start())
