"""Data-quality operators for readings tables: date validation, exact dedup, day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_analytics.functions.dates import is_valid_day


def invalid_dates(df: DataFrame, date_col: str = "data_date") -> DataFrame:
    """Rows whose date text is not a valid day, with ``reason`` null_date or bad_format."""
    reason = F.when(F.col(date_col).isNull(), F.lit("null_date")).otherwise(F.lit("bad_format"))
    return df.where(~is_valid_day(F.col(date_col))).withColumn("reason", reason)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct full row (nulls equal to nulls); rows differing anywhere stay."""
    return df.dropDuplicates()


def rows_per_day(df: DataFrame, date_col: str = "data_date") -> DataFrame:
    """Row count per distinct date text as stored (null dates form one group)."""
    return df.groupBy(date_col).agg(F.count(F.lit(1)).alias("row_count"))
