"""A star of the whole sales history, extended by ingestion day.

Facts and the dimension rows of each day are stored in a folder for that day.  Loading a
day again replaces its folders and nothing else, so days can be loaded in any order.
What holds over all days follows from them on reading: a dimension has, for each key,
the row of the latest day with that key, and a customer's names over time are the runs of
equal names in the order of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions.money import money_sum, revenue
from saleslake.schemas import DIMENSIONS, FACT_COLUMNS, PARTITION_COLUMNS


def add_days(silver: DataFrame, target: str) -> None:
    """Load the ingestion days that ``silver`` holds, each with all its rows, into the history."""
    rows = silver.withColumn("ingestion_day", F.make_date(*PARTITION_COLUMNS))
    tables = {"fact_sales": rows.select("ingestion_day", *FACT_COLUMNS)}
    for table, (key, attributes) in DIMENSIONS.items():
        best = F.max(F.struct("date", "transaction_id", *attributes)).alias("best")
        of_day = rows.groupBy("ingestion_day", key).agg(best)
        tables[table] = of_day.select("ingestion_day", key, *(F.col(f"best.{a}").alias(a) for a in attributes))
    for table, df in tables.items():
        writer = df.hint("rebalance", "ingestion_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("ingestion_day").parquet(f"{target}/{table}")


def history_star(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The fact with every row of the history, and dimensions with one row per key."""
    star = {"fact_sales": spark.read.parquet(f"{target}/fact_sales")}
    for table, (key, attributes) in DIMENSIONS.items():
        latest = F.max(F.struct("ingestion_day", *attributes)).alias("latest")
        days = spark.read.parquet(f"{target}/{table}").groupBy(key).agg(latest)
        star[table] = days.select(key, *(F.col(f"latest.{a}").alias(a) for a in attributes))
    return star


def monthly_report(star: dict[str, DataFrame]) -> DataFrame:
    """Sales, units and revenue per month of sale, city and category.

    Facts are summed per store and product first, so a store with very many sales
    brings few rows into the joins.
    """
    sums = star["fact_sales"].groupBy(F.trunc("date", "month").alias("month"), "store_id", "product_id").agg(
        F.count("*").alias("n"), F.sum("quantity_sold").alias("units"), revenue(F.col("total_amount")).alias("revenue")
    )
    joined = sums.join(star["dim_store"], "store_id").join(star["dim_product"], "product_id")
    return joined.groupBy("month", "city", "category").agg(
        F.sum("n").alias("n_sales"), F.sum("units").alias("units"), money_sum(F.col("revenue")).alias("revenue")
    )


def customer_versions(spark: SparkSession, target: str) -> DataFrame:
    """Each customer's names over time with the days on which they were valid.

    A version is an unbroken run of equal names over the days that hold the customer.
    ``valid_to`` is the first day of the next version, null for the last.
    """
    in_time = Window.partitionBy("customer_id").orderBy("ingestion_day")
    days = spark.read.parquet(f"{target}/dim_customer")
    first = F.row_number().over(in_time) == 1
    changed = first | ~F.col("customer_name").eqNullSafe(F.lag("customer_name").over(in_time))
    starts = days.withColumn("changed", changed).where("changed")
    return starts.select(
        "customer_id",
        F.row_number().over(in_time).alias("version"),
        "customer_name",
        F.col("ingestion_day").alias("valid_from"),
        F.lead("ingestion_day").over(in_time).alias("valid_to"),
    )
