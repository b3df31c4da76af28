"""Choosing how to join tables whose size depends on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers up to this count are sent to every task; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def sized(rows: DataFrame) -> DataFrame:
    """``rows`` marked for broadcast if they are few. They are counted first, so pass checkpointed rows."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
