"""Erasing customers from every layer of the lake.

Nothing is changed in place: each layer is written again without the customers, into a
folder of its own.  Switch readers to the new folders and then delete the old ones; until
that is done, the customers' data still exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.plans.history import add_days
from saleslake.sinks.silver import replace_batches
from saleslake.sources.raw import parse_lines
from saleslake.sources.silver import read_silver


def customers_named(lines: DataFrame, customers: list[str]) -> DataFrame:
    """``lines`` with ``named``: which of ``customers`` each line names.

    A JSON object names its ``customer_id``.  Any other text, such as a line that broke off,
    names every customer whose id it holds in double quotes.
    """
    ids = F.array(*(F.lit(c) for c in customers)).cast("array<string>")
    keep = [c for c in lines.columns if c != "line"]
    parsed = parse_lines(lines.withColumn("text", F.col("line")), [*keep, "text"])
    of_object = F.filter(ids, lambda c: c.eqNullSafe(F.col("customer_id")))
    of_text = F.filter(ids, lambda c: F.col("text").contains(F.concat(F.lit('"'), c, F.lit('"'))))
    named = F.when(F.col("readable"), of_object).otherwise(of_text)
    return parsed.select(*keep, F.col("text").alias("line"), named.alias("named")).select(*lines.columns, "named")


def _per_customer(named: DataFrame, count: str) -> DataFrame:
    return named.select(F.explode("named").alias("customer_id")).groupBy("customer_id").agg(F.count("*").alias(count))


def erase_customers(customers: list[str], layers: dict[str, DataFrame], silver: DataFrame, target: str) -> DataFrame:
    """Write all layers without ``customers`` below ``target``; return what was erased of each.

    ``layers`` names tables of raw lines, such as the landed files and their replaced
    versions.  Kept lines keep their text and number.  Silver's other rows keep their
    ingestion time.  The warehouse's history is built again, as names of stores and products
    may have come from an erased sale.  The result has a row for each listed customer, with
    ``<layer>_lines`` for each layer and ``silver_rows``.
    """
    spark = silver.sparkSession
    customers = sorted(set(customers))
    erased = spark.createDataFrame([(c,) for c in customers], "customer_id string")
    for name, lines in layers.items():
        named = customers_named(lines, customers)
        named.where(F.size("named") == 0).drop("named").write.parquet(f"{target}/{name}")
        erased = erased.join(_per_customer(named, f"{name}_lines"), "customer_id", "left")
    listed = F.coalesce(F.col("customer_id").isin(customers), F.lit(False))
    replace_batches(silver.where(~listed), f"{target}/silver")
    add_days(read_silver(spark, f"{target}/silver"), f"{target}/warehouse")
    rows = silver.where(listed).groupBy("customer_id").agg(F.count("*").alias("silver_rows"))
    return erased.join(rows, "customer_id", "left").fillna(0)
