"""Run one job from the command line.

    python -m keyed_analytics meter_jobs.meters_reported_on_day /data/tables --show 20
    python -m keyed_analytics meter_jobs.table_upsert /data/tables --output /data/out/readings

The job is ``<module>.<function>`` from ``keyed_analytics.plans``; it reads its input tables
from the given folder. Without ``--output`` or ``--show`` the result's rows are counted.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from keyed_analytics.session import build_session

JOB_MODULES = ("meter_jobs", "collection_jobs", "record_jobs", "topic_jobs")


def resolve_job(name: str):
    """The job function named ``<module>.<function>`` in ``keyed_analytics.plans``."""
    module_name, _, function_name = name.partition(".")
    if module_name not in JOB_MODULES or not function_name or function_name.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; use <module>.<function> with module one of {', '.join(JOB_MODULES)}")
    module = importlib.import_module(f"keyed_analytics.plans.{module_name}")
    job = getattr(module, function_name, None)
    params = list(inspect.signature(job).parameters) if callable(job) else []
    if params[:2] != ["spark", "folder"]:
        raise SystemExit(f"{name!r} is not a job taking (spark, folder)")
    return job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keyed_analytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function>, e.g. meter_jobs.table_upsert")
    parser.add_argument("folder", help="folder holding the input Parquet tables")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--output", help="write the result here")
    parser.add_argument("--format", default="parquet", help="format of --output")
    args = parser.parse_args(argv)
    job = resolve_job(args.job)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.output:
        result.write.format(args.format).mode("errorifexists").save(args.output)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
