"""Synthetic raw sales: the producer's value distributions, defects and landing.

``generate_sales`` draws records with ``spark.range`` and per-value seeded
hashes, so any size is produced in parallel and the same seed gives the same
rows at any parallelism.  ``inject_defects`` makes 5% of rows messy the way
the producer does, and ``land_batch`` writes records as one raw JSON Lines
batch named by its UTC time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions.draws import bernoulli, choice, uniform, uniform_int
from saleslake.schemas import RECORD_FIELDS
from saleslake.session import hadoop_fs

# Product categories and payment methods the producer draws from.
CATEGORIES = ["Liquor", "Grocery", "Clothing", "Electronics", "Furniture"]
PAYMENT_METHODS = ["Credit Card", "Cash", "Debit Card", "Mobile Pay", "PayPal"]

# Words and names for product and customer names (any short lists will do:
# the producer's names are random and independent of the ids).
PRODUCT_WORDS = [
    "amber", "anchor", "basin", "beacon", "bramble", "canvas", "cedar", "cobalt", "copper", "drift",
    "ember", "fable", "harbor", "jasper", "kettle", "lantern", "lumen", "meadow", "mosaic", "nectar",
    "orchid", "pebble", "prairie", "quill", "rustic", "sable", "summit", "timber", "tundra", "velvet",
]
FIRST_NAMES = [
    "Alex", "Blake", "Casey", "Dana", "Eli", "Frankie", "Gray", "Harper", "Indy", "Jordan",
    "Kai", "Logan", "Morgan", "Noel", "Oakley", "Parker", "Quinn", "Reese", "Sage", "Taylor",
]
LAST_NAMES = [
    "Adams", "Brooks", "Carter", "Diaz", "Evans", "Foster", "Garcia", "Hughes", "Ito", "Jensen",
    "Kim", "Lopez", "Moore", "Nguyen", "Owens", "Patel", "Reyes", "Silva", "Turner", "Walsh",
]

MESSY_RATIO = 0.05
# Mean length of one landed line in bytes, used to turn a size into a row count.
MEAN_LINE_BYTES = 350


def rows_for_megabytes(target_mb: float) -> int:
    return max(1, int(target_mb * 1024 * 1024 / MEAN_LINE_BYTES))


def generate_sales(
    spark: SparkSession,
    rows: int,
    seed: int = 42,
    today: dt.date = dt.date(2025, 11, 1),
    stores: DataFrame | None = None,
) -> DataFrame:
    """``rows`` clean sales records with the producer's distributions.

    Transaction ids are 8 hex digits (they repeat by chance), dates lie in
    the 365 days up to ``today``, quantities are 1 to 5 and prices uniform in
    [1, 500] with cents; the total is quantity x price rounded to cents.
    Sales are spread evenly over ``stores`` (``store_id, store_name, city``), by
    default five numbered ones.
    """
    if stores is None:
        number = (F.col("id") + 1).cast("string")
        stores = spark.range(5).select(
            F.concat(F.lit("S"), number).alias("store_id"),
            F.concat(F.lit("Store "), number).alias("store_name"),
            F.concat(F.lit("Town "), number).alias("city"),
        )
    # Stores are few next to sales; one task numbers them.
    numbered = stores.withColumn("_store", F.row_number().over(Window.orderBy("store_id")))
    rid = F.col("id")

    def u(purpose: str) -> Column:
        return uniform(seed, purpose, rid)

    qty = uniform_int(1, 5, seed, "quantity", rid)
    price = F.round(F.lit(1.0) + u("price") * F.lit(499.0), 2)
    base = spark.range(int(rows)).select(
        F.substring(F.lower(F.hex(F.xxhash64(F.lit(seed), F.lit("txn"), rid))), 1, 8).alias("transaction_id"),
        F.date_sub(F.lit(today), uniform_int(0, 365, seed, "date", rid)).alias("date"),
        (uniform_int(0, max(1, numbered.count()) - 1, seed, "store", rid) + 1).alias("_store"),
        F.concat(F.lit("P"), uniform_int(1000, 9999, seed, "product", rid).cast("string")).alias("product_id"),
        F.initcap(choice(PRODUCT_WORDS, seed, "word", rid)).alias("product_name"),
        choice(CATEGORIES, seed, "category", rid).alias("category"),
        F.concat(F.lit("C"), uniform_int(1000, 9999, seed, "customer", rid).cast("string")).alias("customer_id"),
        F.concat_ws(" ", choice(FIRST_NAMES, seed, "first", rid), choice(LAST_NAMES, seed, "last", rid)).alias("customer_name"),
        qty.alias("quantity_sold"),
        price.alias("unit_price"),
        choice(PAYMENT_METHODS, seed, "payment", rid).alias("payment_method"),
        rid.alias("_row"),
    )
    return base.join(numbered, "_store", "left").select(
        "transaction_id",
        "date",
        "store_id",
        "store_name",
        "city",
        "product_id",
        "product_name",
        "category",
        "customer_id",
        "customer_name",
        "quantity_sold",
        "unit_price",
        F.round(F.col("quantity_sold") * F.col("unit_price"), 2).alias("total_amount"),
        "payment_method",
        "_row",
    )


def inject_defects(records: DataFrame, identity: list[str], seed: int = 42, ratio: float = MESSY_RATIO) -> DataFrame:
    """Make a share of rows messy: free prices, missing names, negative quantities.

    Each row is picked with probability ``ratio``; within picked rows the
    price becomes the text FREE (p = 0.5), the customer name null (p = 0.5)
    and the quantity -5 (p = 0.3), independently.  The total keeps its old,
    now stale, value.  ``identity`` names the columns that identify a row;
    the draws hash them with the seed, so results do not depend on
    partitioning.  ``unit_price`` comes out as text.
    """
    ident = [F.col(c) for c in identity]
    picked = bernoulli(ratio, seed, "pick", *ident)
    free = picked & bernoulli(0.5, seed, "free", *ident)
    no_name = picked & bernoulli(0.5, seed, "name", *ident)
    negative = picked & bernoulli(0.3, seed, "quantity", *ident)
    price_text = F.when(free, F.lit("FREE")).otherwise(F.col("unit_price").cast("string"))
    return records.select(
        *[
            F.when(no_name, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c == "customer_name"
            else F.when(negative, F.lit(-5)).otherwise(F.col(c)).alias(c)
            if c == "quantity_sold"
            else price_text.alias(c)
            if c == "unit_price"
            else F.col(c)
            for c in RECORD_FIELDS
        ],
        picked.alias("messy"),
    )


# A JSON number: what a price's text must look like to be written bare.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def json_line(records: DataFrame) -> Column:
    """One JSON object per record: the fourteen fields in order, nulls explicit.

    ``unit_price`` is written as a bare number when its text is numeric and
    as a JSON string otherwise (FREE, NaN).  ``to_json`` escapes text, so any
    character survives the round trip.
    """
    opts = {"ignoreNullFields": "false"}

    def fields(price: Column) -> Column:
        return F.struct(*[price.alias(c) if c == "unit_price" else F.col(c).cast("string").alias(c) if c == "date" else F.col(c) for c in RECORD_FIELDS])

    numeric = F.coalesce(F.col("unit_price").rlike(JSON_NUMBER_PATTERN), F.lit(False))
    as_number = F.to_json(fields(F.col("unit_price").cast("double")), opts)
    as_text = F.to_json(fields(F.col("unit_price")), opts)
    return F.when(numeric, as_number).otherwise(as_text)


def batch_name(at: dt.datetime) -> str:
    """``sales_YYYYMMDD_HHMMSS`` for a UTC time."""
    return "sales_" + at.strftime("%Y%m%d_%H%M%S")


def land_batch(spark: SparkSession, records: DataFrame, lake_root: str, at: dt.datetime, prefix: str = "raw/sales") -> str:
    """Write records as the directory batch ``<prefix>/sales_<at>/part-NNNNN.json``.

    Spark writes the part files in parallel; they are then given the
    ``.json`` names the batch reader expects.  Returns the batch folder.
    """
    folder = f"{lake_root.rstrip('/')}/{prefix.strip('/')}/{batch_name(at)}"
    records.select(json_line(records).alias("value")).write.mode("errorifexists").text(folder)
    fs, path = hadoop_fs(spark, folder)
    parts = sorted(
        (s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    jvm = spark.sparkContext._jvm
    for i, part in enumerate(parts):
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(path, f"part-{i:05d}.json"))
    return folder

