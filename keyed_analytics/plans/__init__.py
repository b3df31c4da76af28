"""End-to-end jobs over the input tables.

Every job takes a Spark session and the folder holding the input Parquet tables
(``meter_days.parquet``, ``kv_ops.parquet``, ...) and returns a DataFrame. Jobs that store
tables, versions, quarantines or stream checkpoints put them in a fresh folder under the
session's work folder (``spark.checkpoint.dir``). Each job module also holds, as
``*_SQL`` constants, a DuckDB statement over the same tables that states what the job
returns, used to check it.
"""
