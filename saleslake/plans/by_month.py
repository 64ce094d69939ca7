"""A second layout of Silver, by month of sale.

Silver is laid out by ingestion day, so a report on one month of sales would read every
day's files.  Here each month has a folder with few large files.  A run rewrites only the
months whose batches have changed, into new folders, and a manifest names those that count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.lasting import manifests

MANIFEST = "sale_month date, content string, version string"


def _months(spark: SparkSession, target: str) -> DataFrame:
    complete = [n for n, whole in manifests(spark, target).items() if whole]
    if not complete:
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).parquet(f"{target}/_manifests/{max(complete)}")


def rewrite_by_month(silver: DataFrame, target: str) -> int:
    """Bring the layout by month up to date with ``silver``; return the number of months written."""
    spark = silver.sparkSession
    rows = silver.withColumn("sale_month", F.trunc("date", "month"))
    # Which batches, as of which arrival, a month's rows come from, as one number.
    content = F.sum(F.xxhash64("batch", "ingested_at").cast("decimal(38,0)")).cast("string")
    now = rows.groupBy("sale_month").agg(content.alias("content"))
    held = [tuple(r) for r in _months(spark, target).collect()]
    known = {(month, content): version for month, content, version in held}
    # One row per calendar month.
    now = [tuple(r) for r in now.collect()]
    due = [month for month, content in now if (month, content) not in known]
    if not due and len(now) == len(held):
        return 0
    version = uuid.uuid4().hex[:12]
    if due:
        wanted = F.col("sale_month").isin([m for m in due if m is not None])
        wanted = wanted | F.col("sale_month").isNull() if None in due else wanted
        # Rows are dealt by month; months too large for one task are split into files of good size.
        changed = rows.where(wanted).hint("rebalance", "sale_month")
        changed.write.partitionBy("sale_month").parquet(f"{target}/version={version}")
    manifest = [(month, content, known.get((month, content), version)) for month, content in now]
    number = max(manifests(spark, target), default=0) + 1
    spark.createDataFrame(manifest, MANIFEST).coalesce(1).write.parquet(f"{target}/_manifests/{number}")
    return len(due)


def read_months(spark: SparkSession, target: str, months: list | None = None) -> DataFrame:
    """Silver rows with their ``sale_month``; with ``months`` only those months' files are read."""
    live = [r for r in _months(spark, target).collect() if months is None or r["sale_month"] in months]
    paths = [f"{target}/version={r['version']}/sale_month={r['sale_month'] or '__HIVE_DEFAULT_PARTITION__'}" for r in live]
    if not paths:
        raise ValueError(f"{target} holds none of these months")
    rows = spark.read.option("basePath", target).parquet(*paths)
    return rows.withColumn("sale_month", F.col("sale_month").cast("date")).drop("version")
