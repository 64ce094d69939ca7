"""Streaming ingest: raw batch files into Silver as they land.

The raw prefix is read as a Structured Streaming text source (recursive, so
directory batches are seen).  Each micro-batch only tells which batches were
touched; every touched batch is then re-read whole from storage, cleaned
(duplicate removal spans all of a directory batch's parts, whenever they
arrived) and written below ``<silver>/batch=<name>/``, in one write for all of
them that replaces their partitions.  Where a late part has moved a batch to
another day, its folder is then replaced whole, so that it holds exactly that
batch's clean rows.  A replayed micro-batch rewrites the same folders with the
same rows, and the checkpoint makes a restarted query resume after the last
committed micro-batch.

The ingestion time of a batch is its arrival: the latest object-created
notice of any of its files.  Notices come from a callable so every
micro-batch sees the notices delivered so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.batches import batch_of_path, is_directory_part
from saleslake.functions.money import money_sum
from saleslake.operators.clean import clean, dedup_exact
from saleslake.operators.reports import store_daily_counts
from saleslake.plans.refine import batch_arrivals, stamp
from saleslake.schemas import PARTITION_COLUMNS, RECORD_FIELDS
from saleslake.session import hadoop_fs
from saleslake.sources.raw import once, parse_raw_lines, relative_path
from saleslake.sources.silver import silver_schema


def raw_stream(spark: SparkSession, raw_root: str, prefix: str = "raw/sales") -> DataFrame:
    """The raw prefix as a stream of ``(source_file, line)``."""
    return (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .option("maxFileAge", "36500d")
        .load(f"{raw_root.rstrip('/')}/{prefix.strip('/')}")
        .select(relative_path(spark, F.col("_metadata.file_path"), raw_root).alias("source_file"), F.col("value").alias("line"))
    )


def read_batches(spark: SparkSession, raw_root: str, touched: list[tuple[str, bool, str]], prefix: str) -> DataFrame:
    """Every line currently landed for the given batches, as a line table."""
    root = raw_root.rstrip("/")
    paths = sorted(
        {f"{root}/{path.rsplit('/', 1)[0]}" if is_dir else f"{root}/{path}" for _, is_dir, path in touched}
    )
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(paths)
        .select(
            # Behind a generator, or each later look at the path would work it out again.
            once(relative_path(spark, F.col("_metadata.file_path"), raw_root)).alias("source_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("value").alias("line"),
        )
    )
    names = [name for name, _, _ in touched]
    return lines.where(batch_of_path(F.col("source_file")).isin(names))


def touched_batches(micro: DataFrame) -> list[tuple[str, bool, str]]:
    """``(batch, is_directory, one of its paths)`` for batches with new files."""
    files = (
        micro.select("source_file")
        .distinct()
        .select(
            batch_of_path(F.col("source_file")).alias("batch"),
            is_directory_part(F.col("source_file")).alias("is_dir"),
            "source_file",
        )
        .where(F.col("batch").isNotNull())
    )
    return sorted({(r["batch"], bool(r["is_dir"]), r["source_file"]) for r in files.collect()})


def clean_batches(lines: DataFrame, notices: DataFrame) -> DataFrame:
    """Silver rows (with ``batch``) of the batches whose lines are given."""
    cleaned = clean(dedup_exact(parse_raw_lines(lines)))
    arrived = batch_arrivals(lines, notices)
    stamped = stamp(cleaned.join(arrived, "batch", "left"), F.col("arrived_at"))
    return stamped.select("batch", *RECORD_FIELDS, "ingested_at", *PARTITION_COLUMNS)


def _write_batches(rows: DataFrame, root: str, by: list[str]) -> None:
    """Write rows partitioned by ``by``, replacing only the partitions that get rows."""
    writer = rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(root)


def _days_held(spark: SparkSession, batch_folder: str) -> int:
    """The number of day partitions in a batch's folder, 0 if there is none."""
    fs, folder = hadoop_fs(spark, batch_folder)
    level = [folder] if fs.exists(folder) else []
    for column in PARTITION_COLUMNS:
        below = [s.getPath() for path in level for s in fs.listStatus(path)]
        level = [path for path in below if path.getName().startswith(f"{column}=")]
    return len(level)


def _handler(
    spark: SparkSession,
    raw_root: str,
    silver_root: str,
    notices: Callable[[], DataFrame],
    prefix: str,
    daily_root: str | None,
):
    def handle(micro: DataFrame, batch_id: int) -> None:
        touched = touched_batches(micro)
        if not touched:
            return
        _write_batches(clean_batches(read_batches(spark, raw_root, touched, prefix), notices()), silver_root, ["batch", *PARTITION_COLUMNS])
        folders = {name: f"{silver_root}/batch={name}" for name, _, _ in touched}
        held = {name: _days_held(spark, folder) for name, folder in folders.items()}
        for name in (name for name, days in held.items() if days > 1):
            files = [t for t in touched if t[0] == name]
            moved = clean_batches(read_batches(spark, raw_root, files, prefix), notices()).drop("batch")
            moved.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
                *PARTITION_COLUMNS
            ).parquet(folders[name])
        written = [folders[name] for name, days in held.items() if days]
        if daily_root is not None and written:
            _write_batches(store_daily_counts(read_stream_silver(spark, silver_root, written), ["batch"]), daily_root, ["batch"])

    return handle


def start_batch_ingest(
    spark: SparkSession,
    raw_root: str,
    silver_root: str,
    checkpoint: str,
    notices: Callable[[], DataFrame],
    prefix: str = "raw/sales",
    available_now: bool = True,
    daily_root: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops when caught up.

    When ``daily_root`` is given, each batch's per-store daily sales and
    revenue are kept up to date there as well (see ``daily_store_revenue``).
    """
    writer = (
        raw_stream(spark, raw_root, prefix)
        .writeStream.foreachBatch(_handler(spark, raw_root, silver_root, notices, prefix, daily_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_silver(spark: SparkSession, silver_root: str, folders: list[str] | None = None) -> DataFrame:
    """The Silver written by the ingest stream, or some batches' folders of it, in the batch job's column order."""
    schema = silver_schema(with_batch=False)
    fields = ["batch STRING"] + [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
    return (
        spark.read.schema(", ".join(fields))
        .option("basePath", silver_root)
        .parquet(*(folders or [silver_root]))
        .select("batch", *RECORD_FIELDS, "ingested_at", *PARTITION_COLUMNS)
    )


def daily_store_revenue(spark: SparkSession, daily_root: str) -> DataFrame:
    """Per store and sale date, sales and revenue over all batches ingested so far."""
    per_batch = spark.read.schema("store_id string, sale_date date, n_sales bigint, revenue decimal(18,2)").parquet(daily_root)
    return per_batch.groupBy("store_id", "sale_date").agg(
        F.sum("n_sales").cast("bigint").alias("n_sales"), money_sum(F.col("revenue")).alias("revenue")
    )
