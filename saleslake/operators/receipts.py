"""Sales matched with the receipts of the stores' tills, which know the time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.batches import stamp_time
from saleslake.functions.money import revenue
from saleslake.operators.clean import passes_rules, sale_date


def store_weekday_profile(clean_rows: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each store's sales and share of revenue by weekday and hour.

    A sale's receipt has its transaction, store and date; the earliest counts.  Receipts are
    reduced to one per such key first, so no sale is matched twice, and as the key includes
    the transaction, the sales of a large store are spread over all tasks.
    """
    keys = ["transaction_id", "store_id", "date"]
    first = receipts.withColumn("date", F.to_date("sold_at")).groupBy(*keys).agg(F.min("sold_at").alias("sold_at"))
    sales = clean_rows.select(*keys, "total_amount").join(first, keys, "left")
    sums = sales.groupBy(
        "store_id", (F.weekday("date") + 1).alias("weekday"), F.hour("sold_at").alias("hour")
    ).agg(F.count("*").alias("n_sales"), revenue(F.col("total_amount")).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("store_id"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return sums.withColumn("revenue_share", share)


def reconcile(parsed: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per store and day, how the sales on receipts compare with those in the lake.

    ``parsed`` holds raw records.  A sale is a transaction of a store on a day, and counts
    once however often it occurs, so records need no dedup first.  A record without a
    readable date counts on its batch's day.  Receipts and records meet in one sum per sale.
    """
    sale = ["store_id", "day", "transaction_id"]
    day = F.coalesce(sale_date(F.col("date")), F.to_date(stamp_time(F.col("batch"))))
    flags = lambda receipt, clean, rejected: [receipt.alias("receipt"), clean.alias("clean"), rejected.alias("rejected")]
    yes, no = F.lit(True), F.lit(False)
    rung_up = receipts.withColumn("day", F.to_date("sold_at")).select(*sale, *flags(yes, no, no))
    in_lake = parsed.withColumn("day", day).dropna(subset=["transaction_id", "store_id"])
    in_lake = in_lake.select(*sale, *flags(no, passes_rules(), ~passes_rules()))
    sales = rung_up.unionByName(in_lake).groupBy(*sale).agg(
        *(F.max(flag).alias(flag) for flag in ("receipt", "clean", "rejected"))
    )
    return sales.where("receipt OR clean").groupBy("store_id", "day").agg(
        F.count_if(F.expr("receipt AND clean")).alias("n_both"),
        F.count_if(F.expr("receipt AND rejected AND NOT clean")).alias("n_rejected"),
        F.count_if(F.expr("receipt AND NOT rejected AND NOT clean")).alias("n_missing"),
        F.count_if(F.expr("NOT receipt")).alias("n_no_receipt"),
    )
