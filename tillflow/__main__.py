"""Run one job from the command line.

    python -m tillflow <job> <root> [--out PATH] [--show N]
    spark-submit --py-files tillflow.zip -m tillflow <job> <root> --out PATH

``root`` holds the tables as ``<root>/<table>.parquet``. The result is
written as Parquet to ``--out`` (a new path), or its first rows are shown.
``python -m tillflow --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tillflow.jobs import checkout, cleaning, integrity, intake, replay, reports, store, streaming

MODULES = [store, cleaning, reports, integrity, checkout, intake, replay, streaming]


def available_jobs() -> dict[str, object]:
    """Every public ``job(spark, root)`` function of the job modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "root"] and returns_frame):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillflow", description="Run one tillflow job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; use --list")
    spark = SparkSession.builder.appName(f"tillflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
