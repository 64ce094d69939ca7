"""One spelling for each name throughout Silver.

Spellings of a field belong together if they differ only in case and outer spaces.  The
most frequent one, without its outer spaces, is the standard; ties go to the greater text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.sinks.silver import replace_batches

NAME_FIELDS = ["store_name", "city", "product_name", "category", "customer_name", "payment_method"]


def standard_spellings(silver: DataFrame) -> DataFrame:
    """Per field and distinct value: ``field, spelling, standard, n_rows``."""
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("spelling")) for f in NAME_FIELDS)))
    counts = silver.select(values.alias("v")).select("v.*").where("spelling IS NOT NULL")
    counts = counts.groupBy("field", "spelling").agg(F.count("*").alias("n_rows"))
    named = counts.withColumn("bare", F.btrim("spelling", F.lit(" "))).withColumn("name", F.lower("bare"))
    # Outer spaces don't make another candidate.
    bare = named.groupBy("field", "name", "bare").agg(F.sum("n_rows").alias("n"))
    standard = bare.groupBy("field", "name").agg(F.max(F.struct("n", "bare"))["bare"].alias("standard"))
    return named.join(standard, ["field", "name"]).select("field", "spelling", "standard", "n_rows")


def standardize(silver: DataFrame, spellings: DataFrame, target: str) -> None:
    """Write Silver to ``target`` with each name replaced by its standard; ``silver`` stays.

    Only spellings that change are joined.  Give both tables as read from files: their sizes
    are known then, and Spark can split the rows of a very common name over several tasks.
    """
    rows, changed = silver, spellings.where("spelling <> standard")
    for field in NAME_FIELDS:
        of_field = changed.where(F.col("field") == field).select(F.col("spelling").alias(field), "standard")
        rows = rows.join(of_field, field, "left").withColumn(field, F.coalesce("standard", field)).drop("standard")
    replace_batches(rows.select(*silver.columns), target)
