"""Run one job from the command line.

    python -m saleslake star_report /data/tables --show 20
    python -m saleslake refine_every_batch /data/tables --output s3a://lake/exports/silver

Refine, model and publish also run alone on a lake that lasts, given what to read and where
to write.  Each takes up what has changed since its last run:

    python -m saleslake refine --source s3a://lake --target s3a://lake/silver
    python -m saleslake model --source s3a://lake/silver --target s3a://lake/gold
    python -m saleslake publish --source s3a://lake/gold --target s3a://lake/warehouse

The job name is any public job in ``saleslake.jobs``; its result is shown or
written as Parquet.  Jobs that write tables put them below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from saleslake.jobs import history, lake, models, ops, raw, reports, steps, synth
from saleslake.plans.lasting import model_newest_day, refine_changed
from saleslake.plans.publish import publish_warehouse
from saleslake.session import path_exists, use_utc
from saleslake.sources.raw import read_landed_files

MODULES = [raw, steps, lake, history, reports, ops, synth, models]


def jobs() -> dict:
    """Public ``(spark, root)`` jobs by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and str(sig.return_annotation) == "DataFrame":
                found.setdefault(name, fn)
    return found


def refine(spark: SparkSession, source: str, target: str) -> None:
    """Refine changed batches of a lake folder's ``raw/sales``, or of a Parquet table of landed lines."""
    if path_exists(spark, f"{source}/raw/sales"):
        landed = read_landed_files(spark, source, with_time=True)
    else:
        landed = spark.read.parquet(source)
    print(f"{refine_changed(landed, target)} batches refined")


def model(spark: SparkSession, source: str, target: str) -> None:
    print(*(f"{table}: {n} rows" for table, n in model_newest_day(spark, source, target).items()), sep="\n")


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Load Gold into the tables of database ``sales``, whose files lie below ``target``."""
    spark.sql("CREATE DATABASE IF NOT EXISTS sales")
    publish_warehouse(spark, source, "sales", folder=target).show()


STAGES = {"refine": refine, "model": model, "publish": publish}


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in STAGES:
        parser = argparse.ArgumentParser(prog=f"saleslake {argv[0]}", description=f"Run the {argv[0]} stage.")
        parser.add_argument("--source", required=True, help="folder to read")
        parser.add_argument("--target", required=True, help="folder to bring up to date")
        args = parser.parse_args(argv[1:])
        spark = SparkSession.builder.appName(f"saleslake-{argv[0]}").getOrCreate()
        use_utc(spark)
        STAGES[argv[0]](spark, args.source.rstrip("/"), args.target.rstrip("/"))
        return
    available = jobs()
    parser = argparse.ArgumentParser(prog="saleslake", description="Run one sales-lake job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding sales_feed, object_arrivals, job_runs and app_logs")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"saleslake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
