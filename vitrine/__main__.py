"""Run one catalogue job from the command line.

    python -m vitrine JOB FOLDER [--as-of "2026-07-01 00:00:00"] [--out DIR] [--show N]

JOB is any function of ``vitrine.plans.jobs`` (``python -m vitrine --list``);
FOLDER holds the tables as ``<table>.parquet``. With ``--out`` the result is
written there as Parquet (JSON with ``--json``), else its first rows are shown.
The Spark session is taken from the environment (``spark-submit`` settings).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vitrine.plans import jobs


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and
            list(inspect.signature(fn).parameters)[:2] == ["spark", "path"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--json", action="store_true")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = available()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.folder:
        parser.error(f"unknown job or missing folder; one of: {', '.join(sorted(known))}")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"vitrine-{args.job}").getOrCreate()
    fn = known[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    df = fn(spark, args.folder, **kwargs)
    if args.out:
        writer = df.write.mode("overwrite")
        (writer.option("ignoreNullFields", "false").json(args.out) if args.json
         else writer.parquet(args.out))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
