"""DataFrame-to-DataFrame operators.

* ``ranges`` - salt and date-range scans, unions of queries, per-window matches and counts.
* ``salting`` - re-salting, wrong-salt checks, keys under many salts, salt migration.
* ``merge`` - latest-value merges of stored rows and change feeds.
* ``positions`` - numbering rows within groups without one task per group.
* ``collections`` - strings, lists and hashes derived from write logs, reads by key or pattern.
* ``records`` - delimited lines to typed rows, typed rows as keyed entries, JSON payloads.
* ``quality`` - date validation, exact deduplication, per-day counts.
* ``sketches`` - distinct-count estimates, heavy hitters, top items.
"""

from keyed_analytics.operators.merge import latest_by_key, reduce_changes, upsert_readings
from keyed_analytics.operators.positions import number_within_groups
from keyed_analytics.operators.ranges import (
    count_rows, rows_per_window, salt_range_filter, salted_range_scan, union_queries, window_row_counts,
)
from keyed_analytics.operators.salting import keys_under_many_salts, migrate_salts, resalt, salt_mismatches

__all__ = [
    "count_rows", "keys_under_many_salts", "latest_by_key", "migrate_salts", "number_within_groups",
    "reduce_changes", "resalt", "rows_per_window", "salt_mismatches", "salt_range_filter", "salted_range_scan",
    "union_queries", "upsert_readings", "window_row_counts",
]
