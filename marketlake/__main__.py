"""Command line: run one report or job over a data root and write its result.

    python -m marketlake resample_candles /data/root /data/out/resampled
    python -m marketlake --list

The result is written as Parquet to the output folder. Jobs that keep
tables of their own (ingest, the order store, streams) write those under
``spark.checkpoint.dir``; set it to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlake.plans import corrections, ingest, market, orders, processing, quality, reports, streams

MODULES = (market, orders, ingest, corrections, processing, quality, reports, streams)


def available() -> dict:
    """Every public function of the plan modules that takes (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="report or job to run")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="output folder (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the reports and jobs")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    jobs = available()
    if args.list or not args.name:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.name not in jobs or not args.root or not args.out:
        parser.error("give a known name, a data root and an output folder (see --list)")
    from pyspark.sql import SparkSession

    from marketlake.session import apply_conf
    builder = SparkSession.builder.appName(f"marketlake-{args.name}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    apply_conf(spark)
    jobs[args.name](spark, args.root).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
