"""Refine: raw batches to Silver.

``refine_latest_batch`` is the pipeline's scheduled step: it picks the batch
with the newest stamp, cleans it and appends it to Silver partitioned by
ingestion day.  Appending is deliberate there; running it twice appends twice.

``refine_every_batch`` cleans every batch, each stamped with its own arrival
time, and writes Silver partitioned by ingestion day and batch with dynamic
partition overwrite.  A rerun rewrites the same partitions with the same rows,
and a run that stopped part-way is completed by running it again, so no
batch is ever lost or written twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from saleslake.functions.batches import batch_of_path, stamp_time
from saleslake.operators.clean import clean, dedup_exact
from saleslake.schemas import PARTITION_COLUMNS, RECORD_FIELDS
from saleslake.sinks.silver import append_by_day, replace_batches
from saleslake.sources.raw import parse_raw_lines
from saleslake.session import path_exists
from saleslake.sources.silver import read_silver


def stamp(df: DataFrame, at: Column) -> DataFrame:
    """Add ``ingested_at`` and the UTC year, month and day of it as partitions.

    The partition columns follow the ingestion clock, never the sale date.
    """
    return df.withColumn("ingested_at", at).withColumns(
        {
            "sales_year": F.year("ingested_at"),
            "sales_month": F.month("ingested_at"),
            "sales_day": F.dayofmonth("ingested_at"),
        }
    )


def batch_files(lines: DataFrame) -> DataFrame:
    """Distinct ``(batch, source_file)`` pairs of batch files."""
    return (
        lines.select("source_file")
        .distinct()
        .withColumn("batch", batch_of_path(F.col("source_file")))
        .where(F.col("batch").isNotNull())
    )


def batch_arrivals(lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per batch, its arrival: the latest notice time of any of its files."""
    notices = arrivals.select(F.col("object_path").alias("source_file"), "arrived_at")
    return (
        batch_files(lines)
        .join(notices, "source_file")
        .groupBy("batch")
        .agg(F.max("arrived_at").alias("arrived_at"))
    )


@dataclass
class StageCounts:
    """Row counts observed while a refine run writes, without extra passes."""

    observations: dict[str, Observation] = field(default_factory=dict)

    def watch(self, df: DataFrame, name: str) -> DataFrame:
        obs = Observation(name)
        self.observations[name] = obs
        return df.observe(obs, F.count(F.lit(1)).alias("n"))

    def get(self, name: str) -> int:
        return int(self.observations[name].get["n"])


def changed_batches(arrived: DataFrame, silver_path: str) -> DataFrame:
    """Batches of ``arrived`` that Silver lacks or holds from another arrival.

    A part file that lands later, or an upload that replaces an earlier one,
    moves its batch's arrival and so makes the batch due again.
    """
    spark = arrived.sparkSession
    if not path_exists(spark, silver_path):
        return arrived.select("batch")
    held = read_silver(spark, silver_path).select("batch", F.col("ingested_at").alias("arrived_at")).distinct()
    return arrived.join(held, ["batch", "arrived_at"], "left_anti").select("batch")


def refine_every_batch(
    lines: DataFrame,
    arrivals: DataFrame,
    silver_path: str,
    counts: StageCounts | None = None,
    only_new: bool = False,
) -> None:
    """Clean every batch into Silver, partitioned by ingestion day and batch.

    With ``only_new`` only batches whose latest arrival is not the one in Silver
    are cleaned again; a run that stopped part-way is finished by running it
    again.  Without it every batch is rewritten in place.
    """
    counts = counts or StageCounts()
    if only_new:
        due = changed_batches(batch_arrivals(lines, arrivals), silver_path)
        files = batch_files(lines).join(due, "batch", "left_semi").select("source_file")
        lines = lines.join(files, "source_file", "left_semi")
    parsed = counts.watch(parse_raw_lines(lines), "parsed_rows")
    deduped = counts.watch(dedup_exact(parsed), "deduplicated_rows")
    cleaned = counts.watch(clean(deduped), "clean_rows")
    arrived = batch_arrivals(lines, arrivals)
    stamped = stamp(cleaned.join(arrived, "batch", "left"), F.col("arrived_at"))
    replace_batches(
        stamped.select("batch", *RECORD_FIELDS, "ingested_at", *PARTITION_COLUMNS), silver_path
    )


@dataclass
class LatestBatchResult:
    batch: str
    ingested_at_micros: int
    rows_read: int
    rows_kept: int


def refine_latest_batch(
    lines: DataFrame, arrivals: DataFrame, silver_path: str, at_micros: int | None = None
) -> LatestBatchResult:
    """Clean the newest batch and append it to Silver partitioned by ingestion day.

    ``at_micros`` is the ingestion time in UTC microseconds; by default it is
    the batch's arrival.  Only the chosen batch's files are read: their paths
    are pushed into the scan as a filter.
    """
    # The file-to-batch map is small metadata; keep it for the two lookups below.
    files_of = batch_files(lines).persist()
    try:
        latest = (
            files_of.groupBy("batch")
            .agg(F.count("*").alias("n"))
            .select("batch", stamp_time(F.col("batch")).alias("batch_ts"))
            .orderBy(F.desc("batch_ts"), F.desc("batch"))
            .first()
        )
        if latest is None:
            raise ValueError("no raw sales batch found")
        name = latest["batch"]
        files = [r["source_file"] for r in files_of.where(F.col("batch") == name).collect()]
    finally:
        files_of.unpersist()
    batch_lines = lines.where(F.col("source_file").isin(files))
    if at_micros is None:
        row = (
            arrivals.where(F.col("object_path").isin(files))
            .agg(F.unix_micros(F.max("arrived_at")).alias("t"))
            .first()
        )
        if row is None or row["t"] is None:
            raise ValueError(f"no arrival notice found for batch {name}")
        at_micros = int(row["t"])
    counts = StageCounts()
    parsed = counts.watch(parse_raw_lines(batch_lines), "raw_rows")
    cleaned = counts.watch(clean(dedup_exact(parsed)), "clean_rows")
    out = stamp(cleaned, F.timestamp_micros(F.lit(at_micros)))
    append_by_day(out.select(*RECORD_FIELDS, "ingested_at", *PARTITION_COLUMNS), silver_path)
    return LatestBatchResult(name, at_micros, counts.get("raw_rows"), counts.get("clean_rows"))
