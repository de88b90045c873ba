"""Command line: run one job over a folder of exports and write its result.

    python -m carelens list
    python -m carelens run audit_latest /data/exports /data/out/audit_latest [--format parquet|csv]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs


def available_jobs() -> dict:
    skip = {"table", "visits", "register", "catalog"}
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding service_records.parquet, register_rows.parquet, care_items.parquet")
    run.add_argument("output", help="where to write the result (a new folder)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"carelens-{args.job}").getOrCreate()
    result = found[args.job](spark, args.data_dir)
    if args.format == "csv":
        from .sources.reports import write_report_csv

        write_report_csv(result, args.output)
    else:
        result.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
