"""Readers of the Silver layer and its ingestion-day partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.schemas import PARTITION_COLUMNS, RAW_SCHEMA, RECORD_FIELDS
from saleslake.session import hadoop_fs


def silver_schema(with_batch: bool = True) -> T.StructType:
    fields = []
    for f in RAW_SCHEMA.fields:
        dtype = T.DateType() if f.name == "date" else f.dataType
        fields.append(T.StructField(f.name, dtype))
    fields.append(T.StructField("ingested_at", T.TimestampType()))
    fields += [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
    if with_batch:
        fields.append(T.StructField("batch", T.StringType()))
    return T.StructType(fields)


def read_silver(spark: SparkSession, path: str, with_batch: bool = True) -> DataFrame:
    """The whole Silver table with its partition columns, typed explicitly."""
    return spark.read.schema(silver_schema(with_batch)).parquet(path)


def list_silver_days(silver: DataFrame) -> DataFrame:
    """Ingestion days holding rows, with row and batch counts."""
    n_batches = (
        F.countDistinct("batch") if "batch" in silver.columns else F.lit(None).cast("bigint")
    )
    return silver.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("n_rows"), n_batches.alias("n_batches")
    )


def pick_latest_day(days: DataFrame) -> DataFrame:
    """The greatest day, comparing year, month and day as numbers."""
    return days.orderBy(*[F.desc(c) for c in PARTITION_COLUMNS]).limit(1)


def _numbered_dirs(fs, folder, column: str) -> list[tuple[int, object]]:
    """``column=<n>`` subfolders of ``folder`` as (n, path), greatest first."""
    found = []
    if not fs.exists(folder):
        return found
    prefix = column + "="
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].lstrip("-").isdigit():
            found.append((int(name[len(prefix):]), status.getPath()))
    return sorted(found, key=lambda item: item[0], reverse=True)


def _holds_data(fs, folder) -> bool:
    files = fs.listFiles(folder, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def latest_day(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """The newest ingestion day of a Silver table; an empty Silver is an error.

    The partition folders are walked from the greatest year, month and day
    down, comparing the values as numbers, and the first day holding a data
    file wins.  Only folder listings are made, never a scan of the table.
    """
    fs, root = hadoop_fs(spark, path)
    for year, year_dir in _numbered_dirs(fs, root, "sales_year"):
        for month, month_dir in _numbered_dirs(fs, year_dir, "sales_month"):
            for day, day_dir in _numbered_dirs(fs, month_dir, "sales_day"):
                if _holds_data(fs, day_dir):
                    return year, month, day
    raise ValueError(f"Silver at {path} holds no rows")


def day_path(path: str, day: tuple[int, int, int]) -> str:
    y, m, d = day
    return f"{path.rstrip('/')}/sales_year={y}/sales_month={m}/sales_day={d}"


def read_silver_day(
    spark: SparkSession, path: str, day: tuple[int, int, int], with_batch: bool = True
) -> DataFrame:
    """Rows of one ingestion day, from every batch ingested that day.

    Only the day's folder is listed and read (the table root is given as the
    base path, so partition columns are kept), and the partition predicate
    is kept as well.
    """
    y, m, d = day
    silver = (
        spark.read.schema(silver_schema(with_batch))
        .option("basePath", path)
        .parquet(day_path(path, day))
    )
    cond = (F.col("sales_year") == y) & (F.col("sales_month") == m) & (F.col("sales_day") == d)
    keep = (["batch"] if with_batch else []) + RECORD_FIELDS + ["ingested_at"]
    return silver.where(cond).select(*keep)


def silver_batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the batches present in a day-and-batch partitioned Silver table."""
    fs, root = hadoop_fs(spark, path)
    names = set()
    for _, year_dir in _numbered_dirs(fs, root, "sales_year"):
        for _, month_dir in _numbered_dirs(fs, year_dir, "sales_month"):
            for _, day_dir in _numbered_dirs(fs, month_dir, "sales_day"):
                for status in fs.listStatus(day_dir):
                    name = status.getPath().getName()
                    if status.isDirectory() and name.startswith("batch=") and _holds_data(fs, status.getPath()):
                        names.add(name[len("batch="):])
    return sorted(names)
