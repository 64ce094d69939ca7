"""What the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shares that a customer's products are cut into before they are paired.
SHARES = 16


def product_affinity(purchases: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of products that at least one in ``one_in`` of all customers bought both of.

    ``purchases`` holds distinct ``customer_id, product_id``, read from a stored table.  Both
    products of such a pair must have that many customers themselves, so all others are
    dropped before pairing.  A customer's products are paired share by share, in different
    tasks, and pairs are counted before they are shuffled.  ``lift`` above 1 means bought
    together more often than by chance.
    """
    n = purchases.select("customer_id").distinct().count()
    enough = lambda count: F.col(count) * one_in >= n
    products = purchases.groupBy("product_id").agg(F.count("*").alias("n")).where(enough("n"))
    bought = purchases.join(products, "product_id").withColumn("share", F.pmod(F.xxhash64("product_id"), F.lit(SHARES)))
    one = bought.select("customer_id", F.col("product_id").alias("product_a"), F.col("n").alias("n_a"), "share")
    other = bought.select("customer_id", F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    other = other.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    pairs = one.join(other, ["customer_id", "share"]).where("product_a < product_b")
    counts = pairs.groupBy("product_a", "product_b", "n_a", "n_b").agg(F.count("*").alias("n_both")).where(enough("n_both"))
    lift = F.col("n_both").cast("double") * n / (F.col("n_a").cast("double") * F.col("n_b"))
    return counts.select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift"))
