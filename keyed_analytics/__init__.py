"""Spark-native analytics for hash-salted keyed tables, key-value collections and topics.

The package is organised by role:

* ``functions`` - column expressions (salt hash, date ranges, glob patterns, line splitting).
* ``sources`` - reading and writing keyed tables, versioned stores and topics.
* ``operators`` - DataFrame-to-DataFrame transformations (range scans, merges, collections).
* ``streaming`` - Structured Streaming consumers of topics.
* ``plans`` - end-to-end jobs that read the input tables from a folder and return a result.
"""

__version__ = "0.1.0"
