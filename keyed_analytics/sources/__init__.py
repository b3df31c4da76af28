"""Reading and writing keyed tables, versioned stores and topics with Spark's file sources."""

from keyed_analytics.sources.tables import (
    KeyedTable, catalog_schema, create_empty_table, insert_by_position, insert_into, register_view, scan_table, stored_view,
    write_table,
)
from keyed_analytics.sources.topics import append_to_topic, read_topic, stream_table, stream_topic
from keyed_analytics.sources.versions import DeltaStore

__all__ = [
    "DeltaStore", "KeyedTable", "append_to_topic", "catalog_schema", "create_empty_table", "insert_by_position", "insert_into", "stored_view",
    "read_topic", "register_view", "scan_table", "stream_table", "stream_topic", "write_table",
]
