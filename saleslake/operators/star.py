"""The Gold star: one sales fact and three dimensions, and checks over it.

Dimensions are built with one aggregate per key: the surviving attributes
come whole from the row whose ``(date, transaction_id, *attributes)`` is
greatest (nulls lowest, text by code point), so attributes are never mixed
across rows and the result does not depend on partitioning.  The aggregate
combines map-side, so a hot key (one store with a third of all sales) is
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.money import revenue
from saleslake.schemas import DIMENSIONS, FACT_COLUMNS


def fact_sales(silver_day: DataFrame) -> DataFrame:
    """One fact row per Silver row, nine columns, no dedup or aggregation."""
    return silver_day.select(*FACT_COLUMNS)


def dimension(silver_day: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per distinct key with the attributes of its greatest row."""
    best = F.max(F.struct("date", "transaction_id", *attributes)).alias("best")
    return silver_day.groupBy(key).agg(best).select(key, *[F.col(f"best.{a}").alias(a) for a in attributes])


def dim_store(silver_day: DataFrame) -> DataFrame:
    key, attrs = DIMENSIONS["dim_store"]
    return dimension(silver_day, key, attrs)


def dim_product(silver_day: DataFrame) -> DataFrame:
    key, attrs = DIMENSIONS["dim_product"]
    return dimension(silver_day, key, attrs)


def dim_customer(silver_day: DataFrame) -> DataFrame:
    key, attrs = DIMENSIONS["dim_customer"]
    return dimension(silver_day, key, attrs)


def build_star(silver_day: DataFrame) -> dict[str, DataFrame]:
    """The four star tables, keyed by table name."""
    return {
        "fact_sales": fact_sales(silver_day),
        "dim_store": dim_store(silver_day),
        "dim_product": dim_product(silver_day),
        "dim_customer": dim_customer(silver_day),
    }


def star_report(
    fact: DataFrame, stores: DataFrame, products: DataFrame, by: list[str] | None = None
) -> DataFrame:
    """Sales, units and exact revenue of the fact sliced by dimension attributes.

    Dimensions are small next to the fact and keyed uniquely; adaptive
    execution broadcasts them when their measured size allows and falls back
    to a shuffle join otherwise.
    """
    by = by or ["city", "category"]
    joined = fact.join(stores, "store_id").join(products, "product_id")
    return joined.groupBy(*by).agg(
        F.count("*").alias("n_sales"),
        F.sum("quantity_sold").cast("bigint").alias("units"),
        revenue(F.col("total_amount")).alias("revenue"),
    )


def duplicate_key_rows(dim: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first for each key, as a one-row count."""
    return dim.groupBy(key).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n"))


def orphan_rows(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key is absent from the dimension, as a one-row count."""
    keys = dim.select(key).distinct()
    return fact.join(keys, fact[key].eqNullSafe(keys[key]), "left_anti").agg(F.count("*").alias("n"))


def integrity_checks(
    star: dict[str, DataFrame], silver_day: DataFrame | None = None, expected_fact_rows: int | None = None
) -> DataFrame:
    """One row per check with its violation count; all zero for a sound star.

    The fact's row count is compared with the Silver day's rows, or with an
    already known count of them.
    """
    fact = star["fact_sales"]
    if silver_day is not None:
        # +1 per fact row and -1 per Silver row: the sum is the row-count difference.
        signed = fact.select(F.lit(1).alias("d")).unionByName(silver_day.select(F.lit(-1).alias("d")))
        diff = signed.agg(F.abs(F.coalesce(F.sum("d"), F.lit(0))).alias("n"))
    else:
        diff = fact.agg(F.abs(F.count("*") - F.lit(int(expected_fact_rows or 0))).alias("n"))
    parts = [
        duplicate_key_rows(star["dim_store"], "store_id").select(F.lit("dim_store_duplicate_keys").alias("check_name"), "n"),
        duplicate_key_rows(star["dim_product"], "product_id").select(F.lit("dim_product_duplicate_keys").alias("check_name"), "n"),
        duplicate_key_rows(star["dim_customer"], "customer_id").select(F.lit("dim_customer_duplicate_keys").alias("check_name"), "n"),
        orphan_rows(fact, star["dim_store"], "store_id").select(F.lit("fact_missing_store").alias("check_name"), "n"),
        orphan_rows(fact, star["dim_product"], "product_id").select(F.lit("fact_missing_product").alias("check_name"), "n"),
        orphan_rows(fact, star["dim_customer"], "customer_id").select(F.lit("fact_missing_customer").alias("check_name"), "n"),
        diff.select(F.lit("fact_silver_row_difference").alias("check_name"), "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("n").cast("bigint").alias("violations"))


def assert_sound(checks: DataFrame) -> None:
    """Raise when any integrity check found a violation."""
    bad = [r for r in checks.collect() if r["violations"] > 0]
    if bad:
        raise ValueError("star integrity violated: " + ", ".join(f"{r['check_name']}={r['violations']}" for r in bad))


def preview(table: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest key, compared by code point."""
    return table.orderBy(F.col(key).asc_nulls_first()).limit(n)
