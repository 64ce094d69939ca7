"""Jobs over the raw feed: listing, parsing, cleaning and quality reports.

Each job takes the session and the folder holding the lake's tables and
returns a DataFrame.  Jobs whose purpose is to set rows aside (quarantine
tables) write them below the session's shared folder and return the rows as
read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import clean as cleaning
from saleslake.plans.catalog import catalog_raw_files
from saleslake.operators import quality
from saleslake.operators.recovery import recover_sales
from saleslake.session import new_run_dir, use_utc
from saleslake.sources import raw
from saleslake.sources.tables import sales_lines


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return sales_lines(spark, root)


def deduplicated(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedup_exact(raw.parse_raw_lines(_lines(spark, root)))


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of every batch: ``batch`` and the fourteen cleaned fields."""
    return cleaning.clean(deduplicated(spark, root))


def parse_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty batch line under the fixed fourteen-field schema."""
    return raw.parse_raw_lines(_lines(spark, root))


def list_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """The raw batches with their UTC stamps; fails when there is none."""
    return raw.require_rows(raw.list_raw_batches(_lines(spark, root)), "raw sales batch")


def pick_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The batch with the newest stamp in its name."""
    return raw.pick_latest_batch(list_raw_batches(spark, root))


def dedup_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each batch with exact repeats removed, before other cleaning."""
    return deduplicated(spark, root)


def clean_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every batch after all cleaning rules."""
    return clean_rows(spark, root)


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that cleaning drops, with their reason, written to a quarantine table."""
    out = new_run_dir(spark, "rejected_rows")
    cleaning.rejected(deduplicated(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def total_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.total_mismatch_report(deduplicated(spark, root))


def unparsed_sale_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.unparsed_sale_dates(deduplicated(spark, root))


def batch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch line, duplicate, rejection and clean counts."""
    lines = _lines(spark, root)
    report = quality.batch_quality_report(raw.parse_with_readability(lines))
    # Batches without any non-empty line still get a row of zeros.
    batches = raw.list_raw_batches(lines).select("batch")
    counts = [c for c in report.columns if c != "batch"]
    return batches.join(report, "batch", "left").select(
        "batch", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def late_and_future_sales(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_and_future_sales(clean_rows(spark, root))


def raw_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_schema_drift(raw.with_batch(_lines(spark, root)).select("batch", "line"))


def malformed_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Batch lines that are not JSON objects, written to their own table."""
    out = new_run_dir(spark, "malformed_lines")
    raw.malformed_lines(_lines(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _catalog_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Land every ``.json`` file, batch or not, as files again and register them as ``raw_sales``."""
    lines = _lines(spark, root).where(F.col("source_file").endswith(".json"))
    files = new_run_dir(spark, "raw_files")
    lines.select("source_file", F.col("line").alias("value")).write.partitionBy("source_file").text(files)
    return catalog_raw_files(spark, files, files="*.txt")


def catalog_raw_schema(spark: SparkSession, root: str) -> DataFrame:
    """The fields of the raw files with their types, as the catalog's ``raw_sales`` has them."""
    return _catalog_raw_files(spark, root)


def coupon_channel_usage(spark: SparkSession, root: str) -> DataFrame:
    """How often each coupon and channel was used, and by how many customers.

    Both fields lie outside the fixed sales schema, so only ``raw_sales`` has them.
    """
    found = {r["column_name"] for r in _catalog_raw_files(spark, root).collect()}
    # A field that no record has is null in all of them.
    coupon, channel, customer = (
        F.col(c).cast("string") if c in found else F.lit(None).cast("string") for c in ("coupon", "channel", "customer_id")
    )
    return (
        spark.table("raw_sales")
        .groupBy(coupon.alias("coupon"), channel.alias("channel"))
        .agg(F.count("*").alias("n_records"), F.countDistinct(customer).alias("n_customers"))
    )


def recover_rejected_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales that were dropped only because their quantity or price is written in another form."""
    return recover_sales(_lines(spark, root))
