"""Jobs over the whole history of sales, uploads and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.batches import batch_of_path
from saleslake.jobs.lake import build_silver
from saleslake.jobs.raw import clean_rows
from saleslake.operators import arrivals, baskets, logs, receipts, reports, uploads
from saleslake.plans import erasure
from saleslake.plans.by_month import read_months, rewrite_by_month
from saleslake.plans.history import add_days, customer_versions, history_star, monthly_report
from saleslake.plans.spelling import standard_spellings, standardize
from saleslake.session import new_run_dir, use_utc
from saleslake.sources.raw import parse_raw_lines
from saleslake.sources.silver import read_silver
from saleslake.sources.tables import app_logs, object_arrivals, read_table, sales_lines

# The customers with open erasure requests: C1000 to C1019.
ERASED_CUSTOMERS = [f"C{n}" for n in range(1000, 1020)]


def _history(spark: SparkSession, root: str) -> str:
    target = new_run_dir(spark, "history")
    add_days(read_silver(spark, build_silver(spark, root)), target)
    return target


def publish_full_history(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by month, city and category from a star of the whole history."""
    return monthly_report(history_star(spark, _history(spark, root)))


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name that a customer has had, with the days on which it was valid."""
    return customer_versions(spark, _history(spark, root))


def silver_by_sale_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows, batches and dates of each month in Silver's layout by month of sale."""
    target = new_run_dir(spark, "silver_by_month")
    rewrite_by_month(read_silver(spark, build_silver(spark, root)), target)
    return read_months(spark, target).groupBy("sale_month").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("batch").alias("n_batches"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Products that the same customers buy, for offers and shelf planning."""
    path = new_run_dir(spark, "purchases")
    clean_rows(spark, root).select("customer_id", "product_id").distinct().write.parquet(path)
    return baskets.product_affinity(spark.read.parquet(path))


def store_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """When each store sells, to schedule staff and replenishment."""
    return receipts.store_weekday_profile(clean_rows(spark, root), read_table(spark, root, "till_receipts"))


def duplicate_upload_impact(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales that a file's final upload added to or removed from its first one."""
    replaced = read_table(spark, root, "replaced_uploads").where(batch_of_path(F.col("source_file")).isNotNull())
    return uploads.replaced_upload_impact(replaced, sales_lines(spark, root))


def log_message_patterns(spark: SparkSession, root: str) -> DataFrame:
    """What fills the logs, and when each kind of message first appeared."""
    use_utc(spark)
    return logs.message_patterns(app_logs(spark, root))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month's reported revenue grew with later batches, to know when it is final."""
    return reports.revenue_restatements(read_silver(spark, build_silver(spark, root)))


def silver_batch_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The raw files and notices that each batch in Silver was built from."""
    silver = read_silver(spark, build_silver(spark, root))
    return arrivals.batch_lineage(silver, sales_lines(spark, root), object_arrivals(spark, root))


def reconcile_till_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Sales that the tills rang up but the lake lacks, and the reverse, per store and day."""
    use_utc(spark)
    return receipts.reconcile(parse_raw_lines(sales_lines(spark, root)), read_table(spark, root, "till_receipts"))


def standardize_sales_text(spark: SparkSession, root: str) -> DataFrame:
    """Write a Silver with one spelling per name; return each spelling and its standard."""
    silver = read_silver(spark, build_silver(spark, root))
    target = new_run_dir(spark, "standard_silver")
    standard_spellings(silver).write.parquet(f"{target}/spellings")
    spellings = spark.read.parquet(f"{target}/spellings")
    standardize(silver, spellings, f"{target}/sales")
    return spellings


def erase_customers(spark: SparkSession, root: str, customers: list[str] = ERASED_CUSTOMERS) -> DataFrame:
    """Erase customers from raw lines, replaced uploads, Silver and warehouse; count what went."""
    silver = read_silver(spark, build_silver(spark, root))
    layers = {"raw": sales_lines(spark, root), "old": read_table(spark, root, "replaced_uploads")}
    return erasure.erase_customers(customers, layers, silver, new_run_dir(spark, "erased"))
