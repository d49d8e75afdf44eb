"""Run one job from the command line.

    python -m rxlens JOB SOURCE_DIR [--out PATH] [--format parquet|csv|json] [--show N]
                                      [--source parquet|csv|published]

JOB is any job of :mod:`rxlens.jobs` (``python -m rxlens --list`` prints them). The result is
written to PATH when given (a new folder; an existing one is an error), otherwise the first
rows are printed. ``--source`` says what SOURCE_DIR holds: Parquet or headed CSV extracts, or the
runs that ``full_refresh`` publishes. ``--master`` picks a master such as ``local[8]`` for single-machine runs; on
a cluster leave it out and let the launcher supply it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rxlens import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rxlens", description="Run one rxlens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--source", default="parquet", choices=["parquet", "csv", "published"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list or not args.job:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.source_dir:
        parser.error(f"unknown job or missing source folder; jobs: {', '.join(names)}")
    from pyspark.sql import SparkSession

    from rxlens.session import build_session
    from rxlens.sources.loaders import PublishedTables, Tables

    existing = SparkSession.getActiveSession()
    spark = build_session(args.master, app=f"rxlens-{args.job}")
    source = PublishedTables(spark, args.source_dir) if args.source == "published" else Tables(spark, args.source_dir, args.source)
    df = getattr(jobs, args.job)(spark, source)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
