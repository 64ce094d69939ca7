"""Sales reports over clean rows (Silver history).

Money is summed exactly as DECIMAL(18,2) over finite totals.  Every report
aggregates first and only then applies windows, so a window never sees more
than one row per group key (a store's dates, a category's products), never
the raw rows of a hot store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.money import MONEY, money_sum, revenue


def _dated(clean_rows: DataFrame) -> DataFrame:
    return clean_rows.where(F.col("date").isNotNull())


def _month(date: str = "date"):
    return F.trunc(F.col(date), "month")


def daily_sales_summary(clean_rows: DataFrame) -> DataFrame:
    """Per sale date: sales, units, revenue and distinct customers."""
    return _dated(clean_rows).groupBy(F.col("date").alias("sale_date")).agg(
        F.count("*").alias("n_sales"),
        F.sum("quantity_sold").cast("bigint").alias("units"),
        revenue(F.col("total_amount")).alias("revenue"),
        F.countDistinct("customer_id").alias("n_customers"),
    )


def monthly_store_revenue(clean_rows: DataFrame) -> DataFrame:
    """Per store and calendar month of sale: sales, units and revenue."""
    return _dated(clean_rows).groupBy("store_id", _month().alias("month")).agg(
        F.count("*").alias("n_sales"),
        F.sum("quantity_sold").cast("bigint").alias("units"),
        revenue(F.col("total_amount")).alias("revenue"),
    )


def category_mix_by_store(clean_rows: DataFrame) -> DataFrame:
    """Each category's share of its store's revenue."""
    pairs = clean_rows.groupBy("store_id", "category").agg(revenue(F.col("total_amount")).alias("revenue"))
    store_total = F.sum("revenue").over(Window.partitionBy("store_id"))
    share = F.when(store_total != 0, (F.col("revenue") / store_total).cast("double"))
    return pairs.select("store_id", "category", "revenue", share.alias("share"))


def payment_method_share(clean_rows: DataFrame) -> DataFrame:
    """How a month's dated sales split across payment methods."""
    pairs = _dated(clean_rows).groupBy(_month().alias("month"), "payment_method").agg(
        F.count("*").alias("n_sales")
    )
    month_total = F.sum("n_sales").over(Window.partitionBy("month"))
    return pairs.select("month", "payment_method", "n_sales", (F.col("n_sales") / month_total).cast("double").alias("share"))


def top_products_by_category(clean_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each category.

    Ties go to the smaller product id.  The rank filter is planned as a
    per-partition group limit before the window's shuffle.
    """
    per_product = clean_rows.groupBy("category", "product_id").agg(
        revenue(F.col("total_amount")).alias("revenue"),
        F.sum("quantity_sold").cast("bigint").alias("units"),
    )
    order = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "product_id", "revenue", "units")
    )


def top_customers(clean_rows: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest revenue; ties to the smaller id."""
    per_customer = clean_rows.groupBy("customer_id").agg(
        revenue(F.col("total_amount")).alias("revenue"), F.count("*").alias("n_sales")
    )
    top = per_customer.orderBy(F.desc("revenue"), F.asc("customer_id")).limit(k)
    order = Window.orderBy(F.desc("revenue"), F.asc("customer_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "customer_id", "revenue", "n_sales")


def customer_rfm(clean_rows: DataFrame, as_of: str = "2025-11-01") -> DataFrame:
    """Recency (days since last sale), frequency and monetary value per customer."""
    return clean_rows.groupBy("customer_id").agg(
        F.max("date").alias("last_date"),
        F.count("*").alias("n_sales"),
        revenue(F.col("total_amount")).alias("revenue"),
    ).select(
        "customer_id",
        "last_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_date")).cast("int").alias("recency_days"),
        "n_sales",
        "revenue",
    )


def store_monthly_rank(monthly: DataFrame) -> DataFrame:
    """Stores ranked by revenue within each month; ties share a rank."""
    order = Window.partitionBy("month").orderBy(F.desc("revenue"))
    return monthly.select("month", "store_id", "revenue", F.rank().over(order).cast("int").alias("rank"))


def store_daily_revenue(clean_rows: DataFrame) -> DataFrame:
    return _dated(clean_rows).groupBy("store_id", F.col("date").alias("sale_date")).agg(
        revenue(F.col("total_amount")).alias("revenue")
    )


def store_daily_counts(clean_rows: DataFrame, also_by: list[str] = []) -> DataFrame:
    """Sales and revenue per store and sale date, and per ``also_by`` (dated rows only)."""
    return _dated(clean_rows).groupBy(*also_by, "store_id", F.col("date").alias("sale_date")).agg(
        F.count("*").alias("n_sales"), revenue(F.col("total_amount")).alias("revenue")
    )


def store_running_revenue(clean_rows: DataFrame) -> DataFrame:
    """Daily revenue per store and its running total in date order."""
    order = Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return store_daily_revenue(clean_rows).select(
        "store_id", "sale_date", "revenue", F.sum("revenue").over(order).cast(MONEY).alias("cumulative_revenue")
    )


def month_over_month_growth(clean_rows: DataFrame) -> DataFrame:
    """Monthly revenue and its change from the calendar month before.

    The previous month is matched by date, not by row order, so a month
    without sales leaves the next month's previous revenue null.
    """
    monthly = _dated(clean_rows).groupBy(_month().alias("month")).agg(revenue(F.col("total_amount")).alias("revenue"))
    previous = monthly.select(
        F.add_months(F.col("month"), 1).alias("month"), F.col("revenue").alias("previous_revenue")
    )
    growth = F.when(
        F.col("previous_revenue") != 0,
        ((F.col("revenue") - F.col("previous_revenue")) / F.col("previous_revenue")).cast("double"),
    )
    return monthly.join(previous, "month", "left").select("month", "revenue", "previous_revenue", growth.alias("growth"))


# Price bands: label and upper bound (exclusive), in increasing order.
PRICE_BANDS = [("under_10", 10.0), ("10_to_50", 50.0), ("50_to_200", 200.0)]


def price_band(price) -> F.Column:
    expr = F.when(F.isnan(price), F.lit("nan"))
    for label, upper in PRICE_BANDS:
        expr = expr.when(price < upper, F.lit(label))
    return expr.otherwise(F.lit("200_plus"))


def price_band_histogram(clean_rows: DataFrame) -> DataFrame:
    """Rows and units per category and fixed price band."""
    return clean_rows.groupBy("category", price_band(F.col("unit_price")).alias("band")).agg(
        F.count("*").alias("n_rows"), F.sum("quantity_sold").cast("bigint").alias("units")
    )


def store_revenue_outliers(daily: DataFrame, threshold: int = 3) -> DataFrame:
    """Store-days whose revenue is more than ``threshold`` deviations from the store mean.

    The test |z| > k is decided exactly, in integer cents, as
    (n*x - S)^2 > k^2 * (n*Q - S^2), with S and Q the store's sum and sum of
    squares over n days; summation order cannot move a day across the
    boundary.  mean, sd and z are reported as doubles.
    """
    by_store = Window.partitionBy("store_id")
    cents = (F.col("revenue") * 100).cast("decimal(38,0)")
    n = F.count("*").over(by_store).cast("decimal(38,0)")
    total = F.sum(cents).over(by_store)
    squares = F.sum(cents * cents).over(by_store)
    stats = daily.select(
        "store_id",
        "sale_date",
        "revenue",
        n.alias("n"),
        total.alias("total"),
        (n * cents - total).alias("dev"),
        (n * squares - total * total).alias("spread"),
    )
    k2 = F.lit(int(threshold) ** 2).cast("decimal(38,0)")
    outlier = (F.col("spread") > 0) & (F.col("dev") * F.col("dev") > k2 * F.col("spread"))
    # mean and sd come from the exact sums, so they do not depend on the
    # order in which rows were added up.
    nd = F.col("n").cast("double")
    mean = F.col("total").cast("double") / (nd * F.lit(100.0))
    sd = F.sqrt(F.col("spread").cast("double") / (nd * nd * F.lit(10000.0)))
    z = (F.col("revenue").cast("double") - F.col("mean")) / F.col("sd")
    return (
        stats.where(outlier)
        .select("store_id", "sale_date", "revenue", mean.alias("mean"), sd.alias("sd"))
        .select("store_id", "sale_date", "revenue", "mean", "sd", z.alias("z"))
    )


def customer_cohort_retention(clean_rows: DataFrame) -> DataFrame:
    """How many customers of each first month buy again in later months, and for how much.

    Sales are summed per customer and month first, so the window over a customer's months
    holds one row for each, however much a customer buys.
    """
    months = _dated(clean_rows).groupBy("customer_id", _month().alias("month")).agg(
        revenue(F.col("total_amount")).alias("revenue")
    )
    first = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = first.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("n_customers"), money_sum(F.col("revenue")).alias("revenue")
    )
    # All of a cohort's customers bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "n_customers",
        "cohort_size",
        (F.col("n_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def revenue_restatements(silver: DataFrame) -> DataFrame:
    """What each month's revenue was reported as at the end of every day that added to it."""
    added = _dated(silver).groupBy(
        _month().alias("month"), F.to_date("ingested_at").alias("ingestion_day")
    ).agg(F.count("*").alias("n_sales"), revenue(F.col("total_amount")).alias("revenue_added"))
    of_month = Window.partitionBy("month")
    so_far = F.sum("revenue_added").over(of_month.orderBy("ingestion_day")).cast(MONEY)
    final = F.sum("revenue_added").over(of_month)
    share = F.when(F.col("final") != 0, F.col("revenue_to_date").cast("double") / F.col("final").cast("double"))
    totals = added.withColumns({"revenue_to_date": so_far, "final": final})
    return totals.withColumn("share_of_final", share).drop("final")
