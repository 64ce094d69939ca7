"""Dimension history and key quality across all clean sales.

* Attribute conflicts: ids that arrive with more than one attribute set.
* Transaction id collisions: ids shared by different sales.
* The persistent customer dimension, merged day by day by key.

All are aggregates keyed by the id; a hot id (a store with a third of all
sales) is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.schemas import DIMENSIONS, PARTITION_COLUMNS
from saleslake.session import path_exists

# Dimension label -> star table describing its key and attributes.
CONFLICT_DIMENSIONS = {"store": "dim_store", "product": "dim_product", "customer": "dim_customer"}


def dim_attribute_conflicts(clean_rows: DataFrame) -> DataFrame:
    """Per dimension and key: the number of distinct attribute combinations.

    Each row is expanded into one (dimension, key, attributes) entry per
    dimension and all three are aggregated in a single shuffle.  Nulls are
    values and text compares exactly.
    """
    entries = []
    for label, table in CONFLICT_DIMENSIONS.items():
        key, attrs = DIMENSIONS[table]
        entries.append(
            F.struct(
                F.lit(label).alias("dimension"),
                F.col(key).alias("key_value"),
                F.array(*[F.col(a) for a in attrs]).alias("attrs"),
            )
        )
    exploded = clean_rows.select(F.inline(F.array(*entries)))
    per_variant = exploded.groupBy("dimension", "key_value", "attrs").agg(F.count("*").alias("n"))
    return (
        per_variant.groupBy("dimension", "key_value")
        .agg(F.count("*").alias("n_variants"), F.sum("n").cast("bigint").alias("n_rows"))
        .where(F.col("n_variants") > 1)
    )


SALE_FIELDS = ["store_id", "product_id", "customer_id", "date", "quantity_sold", "unit_price"]


def transaction_id_collisions(clean_rows: DataFrame) -> DataFrame:
    """Transaction ids whose clean rows hold at least two distinct sales."""
    per_sale = clean_rows.groupBy("transaction_id", *SALE_FIELDS).agg(F.count("*").alias("n"))
    return (
        per_sale.groupBy("transaction_id")
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count("*").alias("n_variants"))
        .where(F.col("n_variants") >= 2)
    )


def customer_days(silver: DataFrame) -> DataFrame:
    """The customer dimension of every ingestion day, built as for one day.

    One row per (day, customer): the name of the day's greatest
    ``(date, transaction_id, customer_name)`` row.
    """
    day = F.make_date(*[F.col(c) for c in PARTITION_COLUMNS])
    return silver.groupBy(day.alias("day"), "customer_id").agg(
        F.max(F.struct("date", "transaction_id", "customer_name")).alias("best")
    ).select("day", "customer_id", F.col("best.customer_name").alias("customer_name"))


def merge_customer_days(
    spark: SparkSession, days: DataFrame, target_dir: str, previous_dir: str | None = None
) -> DataFrame:
    """Upsert daily customer rows into the persistent customer table by key.

    The newest day that a key occurs on gives its name, even a null one.  The
    table remembers the days merged for each key, so merging a day again changes
    nothing, a customer who arrives late on a merged day is still added, and any
    order of merging gives the same table.  The result is written to
    ``target_dir``, leaving ``previous_dir`` intact.
    """
    result = days.groupBy("customer_id").agg(
        F.max(F.struct("day", "customer_name")).alias("latest"), F.collect_set("day").alias("merged_days")
    )
    if previous_dir is not None and path_exists(spark, previous_dir):
        current = spark.read.parquet(previous_dir).select(
            "customer_id",
            F.struct(F.col("last_day").alias("day"), "customer_name").alias("old"),
            F.col("merged_days").alias("old_days"),
        )
        renewed = F.col("old").isNull() | (F.col("latest.day") >= F.col("old.day"))
        result = result.join(current, "customer_id", "full_outer").select(
            "customer_id",
            F.when(renewed, F.col("latest")).otherwise(F.col("old")).alias("latest"),
            F.when(F.col("old_days").isNull(), F.col("merged_days"))
            .when(F.col("merged_days").isNull(), F.col("old_days"))
            .otherwise(F.array_union("merged_days", "old_days"))
            .alias("merged_days"),
        )
    result = result.select(
        "customer_id",
        F.col("latest.customer_name").alias("customer_name"),
        F.array_min("merged_days").alias("first_day"),
        F.col("latest.day").alias("last_day"),
        F.size("merged_days").cast("bigint").alias("n_days"),
        "merged_days",
    )
    result.write.mode("overwrite").parquet(target_dir)
    return spark.read.parquet(target_dir).drop("merged_days")
