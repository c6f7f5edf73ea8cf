"""Run one batch job from the command line and write its result.

    spark-submit --py-files fanpulse.zip fanpulse/__main__.py monthly_profile_job /data/tables /out/profile
    python -m fanpulse unified_monthly_stats /data/tables /out/monthly --format csv

The job reads the stored tables under ``tables_dir`` (``<name>.parquet``); the result is written
to ``out_dir`` as Parquet (default), CSV with a header, or JSON lines.
"""

from __future__ import annotations

import argparse
import inspect

from fanpulse.plans import archive_reports, audience, capture, checks, extract_reports, feed, timeline_reports, unified
from fanpulse.session import builder

MODULES = (archive_reports, audience, capture, checks, extract_reports, feed, timeline_reports, unified)


def batch_jobs() -> dict[str, object]:
    """Every public job ``(spark, tables_dir, ...)`` of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = batch_jobs()
    parser = argparse.ArgumentParser(prog="fanpulse", description="Run one fan-engagement batch job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the stored tables as <name>.parquet")
    parser.add_argument("out_dir", help="where the result is written")
    parser.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    args = parser.parse_args(argv)
    spark = builder(f"fanpulse-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out_dir)


if __name__ == "__main__":
    main()
