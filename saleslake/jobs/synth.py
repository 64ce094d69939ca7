"""Jobs that make raw sales: defect injection, batch landing and generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.jobs.raw import _lines
from saleslake.operators import synth
from saleslake.operators.clean import clean, dedup_exact
from saleslake.operators.star import dim_store
from saleslake.schemas import RECORD_FIELDS
from saleslake.session import new_run_dir
from saleslake.sources.raw import parse_raw_lines

# Batch time used when none is given: just after the newest batches in the lake.
DEFAULT_LANDING_TIME = dt.datetime(2025, 11, 7, 0, 0, 0)


def _clean_with_position(spark: SparkSession, root: str) -> DataFrame:
    return clean(dedup_exact(parse_raw_lines(_lines(spark, root)), keep_position=True))


def inject_defects(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Clean sales made messy the way the producer does; ``messy`` marks picked rows."""
    rows = _clean_with_position(spark, root).select(
        "batch", F.col("position.source_file").alias("_file"), F.col("position.line_no").alias("_line"), *RECORD_FIELDS
    )
    return synth.inject_defects(rows, ["batch", "_file", "_line"], seed)


def read_landed(spark: SparkSession, folder: str, prefix: str = "raw/sales") -> DataFrame:
    """``(source_file, line)`` of the files under a landed batch folder."""
    rel = F.regexp_extract(F.col("_metadata.file_path"), "(" + prefix + "/.*)$", 1)
    return spark.read.option("lineSep", "\n").text(folder).select(rel.alias("source_file"), F.col("value").alias("line"))


def land_sales_batch(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_LANDING_TIME) -> DataFrame:
    """Land the messy records as one raw JSON Lines batch and return its lines."""
    lake = new_run_dir(spark, "landed")
    folder = synth.land_batch(spark, inject_defects(spark, root), lake, at)
    return read_landed(spark, folder)


def generate_sales_batch(spark: SparkSession, root: str, seed: int = 42, at: dt.datetime = DEFAULT_LANDING_TIME) -> DataFrame:
    """Generate as many sales in the feed's stores as it has lines, 5% messy, and land them."""
    rows = _lines(spark, root).count()
    stores = dim_store(clean(dedup_exact(parse_raw_lines(_lines(spark, root)))))
    generated = synth.generate_sales(spark, rows, seed, stores=stores)
    messy = synth.inject_defects(generated, ["_row"], seed)
    lake = new_run_dir(spark, "generated")
    folder = synth.land_batch(spark, messy, lake, at)
    return read_landed(spark, folder)
