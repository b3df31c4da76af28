"""Structured Streaming consumers of topics: sinks, per-batch counts and keyed state."""

from keyed_analytics.streaming.consume import (
    count_micro_batches, read_batch_outputs, run_stream, stream_to_files,
)
from keyed_analytics.streaming.live import Consumer, delivered_store, start_consumer
from keyed_analytics.streaming.silence import silences, watch_activity
from keyed_analytics.streaming.stateful import (
    all_windowed_counts_stream, apply_changes_stream, dedup_stream, latest_value_stream, running_counts_stream,
    distinct_ids_stream, validate_stream, windowed_counts_stream,
)

__all__ = [
    "Consumer", "delivered_store", "start_consumer",
    "all_windowed_counts_stream", "apply_changes_stream", "count_micro_batches", "dedup_stream", "distinct_ids_stream",
    "latest_value_stream",
    "read_batch_outputs", "run_stream", "running_counts_stream", "silences", "stream_to_files", "validate_stream", "watch_activity",
    "windowed_counts_stream",
]
