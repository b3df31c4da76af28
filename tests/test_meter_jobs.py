"""Jobs over the readings table, each compared with its DuckDB statement."""

from __future__ import annotations

import pytest

from keyed_analytics.plans import meter_jobs as m
from keyed_analytics.plans.inputs import CHANGES_SCHEMA
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.topics import append_to_topic, stream_topic
from keyed_analytics.streaming.stateful import lateness_counts_stream
from tests.conftest import assert_same_rows

CASES = [
    ("meters_reported_on_day", m.meters_reported_on_day, m.METERS_REPORTED_ON_DAY_SQL,
     ["salt", "data_date", "mp_id"]),
    ("table_scan", m.table_scan, m.TABLE_SCAN_SQL, ["salt", "data_date", "mp_id"]),
    ("table_write", m.table_write, m.TABLE_WRITE_SQL, ["salt", "data_date", "mp_id", "energy_kwh", "updated_at"]),
    ("table_upsert", m.table_upsert, m.TABLE_UPSERT_SQL, ["salt", "data_date", "mp_id", "energy_kwh", "seq"]),
    ("sql_over_view", m.sql_over_view, m.SQL_OVER_VIEW_SQL,
     ["salt", "data_date", "mp_id", "energy_kwh", "updated_at"]),
    ("insert_select", m.insert_select, m.INSERT_SELECT_SQL, ["salt", "data_date", "mp_id"]),
    ("resalt", m.resalt_readings, m.RESALT_SQL, ["salt", "data_date", "mp_id", "energy_kwh", "updated_at"]),
    ("salt_range_filter", m.salt_range_filter_job, m.SALT_RANGE_FILTER_SQL,
     ["salt", "data_date", "mp_id", "energy_kwh", "updated_at"]),
    ("salted_range_scan", m.salted_range_scan_job, m.SALTED_RANGE_SCAN_SQL,
     ["salt", "data_date", "mp_id", "energy_kwh", "updated_at"]),
    ("union_queries", m.union_window_queries, m.UNION_QUERIES_SQL, ["window_id", "salt", "data_date", "mp_id"]),
    ("count_rows", m.count_rows_job, m.COUNT_ROWS_SQL, ["row_count"]),
    ("salt_hash_function", m.salt_hash_function, m.SALT_HASH_FUNCTION_SQL, ["salt", "row_count"]),
    ("meter_resalt_copy_job", m.meter_resalt_copy_job, m.METER_RESALT_COPY_JOB_SQL,
     ["salt", "data_date", "mp_id"]),
    ("meter_range_count_job", m.meter_range_count_job, m.METER_RANGE_COUNT_JOB_SQL,
     ["serial_count", "union_count"]),
    ("salt_mismatch_check", m.salt_mismatch_check, m.SALT_MISMATCH_CHECK_SQL,
     ["salt", "data_date", "mp_id", "expected_salt"]),
    ("key_under_many_salts", m.key_under_many_salts, m.KEY_UNDER_MANY_SALTS_SQL,
     ["data_date", "mp_id", "salt_count", "salts"]),
    ("meter_history_lookup", m.meter_history_lookup, m.METER_HISTORY_LOOKUP_SQL,
     ["salt", "data_date", "mp_id", "energy_kwh", "updated_at"]),
    ("daily_row_counts", m.daily_row_counts, m.DAILY_ROW_COUNTS_SQL, ["data_date", "row_count"]),
    ("table_dedup", m.table_dedup, m.TABLE_DEDUP_SQL, ["salt", "data_date", "mp_id", "energy_kwh", "updated_at"]),
    ("salt_migration", m.salt_migration, m.SALT_MIGRATION_SQL,
     ["salt", "data_date", "mp_id", "energy_kwh", "updated_at"]),
    ("date_text_validation", m.date_text_validation, m.DATE_TEXT_VALIDATION_SQL,
     ["salt", "data_date", "mp_id", "reason"]),
    ("table_replace_range", m.table_replace_range, m.TABLE_REPLACE_RANGE_SQL,
     ["salt", "data_date", "mp_id", "energy_kwh", "updated_at"]),
    ("window_union_counts", m.window_union_counts, m.WINDOW_UNION_COUNTS_SQL, ["window_id", "scan_name", "row_count"]),
    ("hot_meter_report", m.hot_meter_report, m.HOT_METER_REPORT_SQL, ["mp_id", "change_count", "share", "rank"]),
    ("meter_change_merge_job", m.meter_change_merge_job, m.METER_CHANGE_MERGE_JOB_SQL,
     ["salt", "data_date", "mp_id", "energy_kwh", "seq"]),
    ("salt_bucket_balance", m.salt_bucket_balance, m.SALT_BUCKET_BALANCE_SQL,
     ["salt", "row_count", "share", "skew_ratio"]),
    ("stream_late_change_watermark", m.stream_late_change_watermark, m.STREAM_LATE_CHANGE_WATERMARK_SQL,
     ["data_day", "change_count", "dropped_count"]),
    ("late_change_report", m.late_change_report, m.LATE_CHANGE_REPORT_SQL,
     ["source", "delay_bucket", "change_count", "max_delay_days"]),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_on_odd_rows(spark, odd, name, job, sql, columns):
    df = job(spark, odd)
    assert df.columns == columns
    assert_same_rows(df, odd, sql)


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_at_scale(spark, medium, name, job, sql, columns):
    assert_same_rows(job(spark, medium), medium, sql)


def test_lateness_does_not_depend_on_files_or_restarts(spark, odd):
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{odd}/meter_day_changes.parquet")
    root = new_run_dir(spark, "lateness-test")
    for part in range(3):  # copies of one change arrive in different runs
        append_to_topic(changes.where(f"seq % 3 = {part} OR seq % 10 = 0").repartition(2), f"{root}/feed")
        counts = lateness_counts_stream(stream_topic(spark, f"{root}/feed", CHANGES_SCHEMA, max_files_per_trigger=1), 40, f"{root}/out", f"{root}/s")
    assert_same_rows(counts, odd, m.STREAM_LATE_CHANGE_WATERMARK_SQL)
    dropped = spark.read.parquet(f"{root}/out/dropped/*")
    assert dropped.select("seq").distinct().count() == counts.agg({"dropped_count": "sum"}).first()[0]
