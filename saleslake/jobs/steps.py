"""The cleaning steps one at a time, each over every raw batch.

Each job runs the refine steps in order up to and including its own, so
the effect of one rule can be inspected on its own: exact dedup, then the
key rule, type conformance, the positive-measure rule, the recomputed total,
the parsed sale date, and finally the ingestion stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.jobs.raw import deduplicated
from saleslake.operators.clean import conform, keep_positive, parse_date, require_keys, with_total
from saleslake.plans.refine import batch_arrivals, stamp
from saleslake.schemas import PARTITION_COLUMNS, RECORD_FIELDS
from saleslake.sources.tables import object_arrivals, sales_lines


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated rows that carry all four keys."""
    return require_keys(deduplicated(spark, root))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Rows with keys, with quantity and price converted to their types."""
    return conform(drop_null_keys(spark, root))


def positive_measures(spark: SparkSession, root: str) -> DataFrame:
    """Rows with keys and a positive quantity and price, totals as received."""
    return keep_positive(conform_types(spark, root))


def recompute_total(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows with the total recomputed from quantity and price."""
    return with_total(positive_measures(spark, root))


def parse_sale_date(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows with recomputed totals and the sale date parsed."""
    return parse_date(recompute_total(spark, root))


def ingestion_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows stamped with their batch's arrival and its UTC day parts."""
    arrived = batch_arrivals(sales_lines(spark, root), object_arrivals(spark, root))
    rows = parse_sale_date(spark, root).join(arrived, "batch", "left")
    return stamp(rows, F.col("arrived_at")).select("batch", *RECORD_FIELDS, "ingested_at", *PARTITION_COLUMNS)
