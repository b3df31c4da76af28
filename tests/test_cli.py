"""The command-line runner resolves jobs by name and writes or counts their results."""

from __future__ import annotations

import pytest

from keyed_analytics.__main__ import main, resolve_job
from keyed_analytics.plans import meter_jobs
from keyed_analytics.session import new_run_dir


def test_resolve_job_by_module_and_name():
    assert resolve_job("meter_jobs.table_upsert") is meter_jobs.table_upsert
    for bad in ("meter_jobs", "os.system", "meter_jobs._readings", "meter_jobs.BUCKETS", "meter_jobs.resalt"):
        with pytest.raises(SystemExit):
            resolve_job(bad)


def test_main_writes_the_result(spark, small):
    out = new_run_dir(spark, "cli-test")
    assert main(["meter_jobs.daily_row_counts", small, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["data_date", "row_count"]
    assert written.agg({"row_count": "sum"}).first()[0] == spark.read.parquet(f"{small}/meter_days.parquet").count()
