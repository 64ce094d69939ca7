"""Sales report jobs over the clean rows of every raw batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.jobs.raw import clean_rows, _lines
from saleslake.operators import dimensions, reports, sketches
from saleslake.operators.clean import clean, dedup_exact
from saleslake.schemas import RECORD_FIELDS
from saleslake.sources.raw import parse_raw_lines


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_sales_summary(clean_rows(spark, root))


def monthly_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_store_revenue(clean_rows(spark, root))


def category_mix_by_store(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_mix_by_store(clean_rows(spark, root))


def payment_method_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_method_share(clean_rows(spark, root))


def top_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_by_category(clean_rows(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(clean_rows(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_rfm(clean_rows(spark, root))


def store_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_monthly_rank(reports.monthly_store_revenue(clean_rows(spark, root)))


def store_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_running_revenue(clean_rows(spark, root))


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.month_over_month_growth(clean_rows(spark, root))


def price_band_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_band_histogram(clean_rows(spark, root))


def store_revenue_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_revenue_outliers(reports.store_daily_revenue(clean_rows(spark, root)))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_customers(clean_rows(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_price_quantiles(clean_rows(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    rows = clean_rows(spark, root).select("product_id", "quantity_sold")
    return sketches.heavy_products(rows, sketches.total_units(rows))


def sample_sales_rows(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A seeded 1% sample of clean sales, the same at any parallelism."""
    positioned = clean(dedup_exact(parse_raw_lines(_lines(spark, root)), keep_position=True))
    drawn = sketches.sample_rows(positioned.select("batch", "position", *RECORD_FIELDS), 0.01, seed)
    return drawn.select("batch", *RECORD_FIELDS)



def dim_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_attribute_conflicts(clean_rows(spark, root))


def transaction_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.transaction_id_collisions(clean_rows(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month buy again in later months."""
    return reports.customer_cohort_retention(clean_rows(spark, root))
