"""Run one job from the command line and write its result.

    python -m tidemark JOB --root FEEDS_FOLDER --out RESULT_FOLDER [--format parquet|csv] [--master local[8]]

``FEEDS_FOLDER`` holds the landed feeds as ``<table>.parquet``.  Set
``spark.checkpoint.dir`` (for example with ``--conf``) to a folder every
executor can reach when running on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from tidemark.plans import jobs
from tidemark.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tidemark")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--root", required=True, help="folder of landed feeds")
    parser.add_argument("--out", required=True, help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    for item in args.conf:
        key, _, value = item.partition("=")
        spark.conf.set(key, value)
    df = registry[args.job](spark, args.root)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
