"""Approximate and sampled views of clean sales.

* Distinct customers use mergeable theta sketches (DataSketches, 2^14
  nominal entries).  A sketch keeps every hash until it holds 2^14 of them,
  so groups up to that size are counted exactly; beyond it the relative
  standard error is about 0.8%, in bounded memory per group.
* Price quantiles use Spark's Greenwald-Khanna ``percentile_approx``, which
  returns values that occur in the data, with rank error below 0.01%.
* Heavy products are found from per-product unit totals.  Spark's hash
  aggregate combines map-side and spills, so memory stays bounded however
  many products there are, and the totals are exact.
* The sample keeps each row by a seeded hash of its content and position,
  independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.draws import bernoulli
from saleslake.schemas import RECORD_FIELDS

THETA_LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_distinct_customers(clean_rows: DataFrame) -> DataFrame:
    """Estimated distinct customers per store and month of sale."""
    return (
        clean_rows.where(F.col("date").isNotNull())
        .groupBy("store_id", F.trunc("date", "month").alias("month"))
        # Sketches skip empty strings; a constant prefix keeps ids distinct and
        # makes the empty id count like any other.
        .agg(
            F.theta_sketch_estimate(
                F.theta_sketch_agg(F.concat(F.lit("id:"), F.col("customer_id")), THETA_LG_K)
            ).alias("n_customers_est")
        )
        .select("store_id", "month", F.col("n_customers_est").cast("bigint"))
    )


def approx_price_quantiles(clean_rows: DataFrame, fractions=(0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Estimated unit price quartiles and 99th percentile per category (NaN excluded)."""
    q = F.percentile_approx("unit_price", list(fractions), QUANTILE_ACCURACY)
    names = ["p25", "p50", "p75", "p99"]
    return (
        clean_rows.where(~F.isnan("unit_price"))
        .groupBy("category")
        .agg(F.count("*").alias("n_rows"), q.alias("q"))
        .select("category", "n_rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    )


def heavy_products(clean_rows: DataFrame, total_units: int, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units, with their units."""
    threshold = float(share) * float(total_units)
    return (
        clean_rows.groupBy("product_id")
        .agg(F.sum("quantity_sold").cast("bigint").alias("units_est"))
        .where(F.col("units_est") >= F.lit(threshold))
    )


def total_units(clean_rows: DataFrame) -> int:
    row = clean_rows.agg(F.sum("quantity_sold").cast("bigint").alias("n")).first()
    return int(row["n"] or 0)


def sample_rows(rows: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw hashes the seed with the row's batch, file and line position and
    its content, so it is the same at any parallelism.  Repeats of one sale
    in a batch are distinct rows and are drawn separately.
    """
    identity = [F.col(c) for c in rows.columns]
    return rows.where(bernoulli(fraction, seed, "sample", *identity))


__all__ = [
    "RECORD_FIELDS",
    "approx_distinct_customers",
    "approx_price_quantiles",
    "heavy_products",
    "sample_rows",
    "total_units",
]
