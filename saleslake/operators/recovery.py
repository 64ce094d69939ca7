"""Sales that cleaning drops only because a number was written in another form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.operators.clean import clean
from saleslake.schemas import RECORD_FIELDS
from saleslake.sources.raw import once, parse_lines, with_batch

# The text of a JSON number, and nothing else.
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def number_in(text: Column) -> Column:
    """The number that a text consists of, null for any other text."""
    return F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))


def whole_number(number: Column) -> Column:
    """A number as a 32-bit integer, null if it has a fraction or is out of range."""
    return F.when(number == F.rint(number), number.try_cast("int"))


def recover_sales(lines: DataFrame) -> DataFrame:
    """Clean sales that appear only once quantities like ``"3"`` or ``2.0`` and quoted prices are read.

    All lines are read in that way and cleaned as usual.  A line that needed it is marked,
    and a sale is returned only if no unmarked line of its batch gives the same one, since
    that sale is counted already.  Sales that differed in their incoming total repeat.
    """
    parsed = parse_lines(with_batch(lines).withColumn("text", F.col("line")), ["batch", "text"])
    # Only where a field could not be read is the line parsed again, with both fields as text.
    unread = F.col("readable") & (F.col("quantity_sold").isNull() | F.col("unit_price").isNull())
    texts = F.when(unread, F.from_json("text", "quantity_sold string, unit_price string"))
    read = parsed.withColumn("texts", texts).select(
        "*", once(F.struct(whole_number(number_in(F.col("texts.quantity_sold"))).alias("quantity"), number_in(F.col("texts.unit_price")).alias("price"))).alias("other")
    )
    usual = (F.col("quantity_sold").isNotNull() | F.col("other.quantity").isNull()) & (
        F.col("unit_price").isNotNull() | F.col("other.price").isNull()
    )
    rows = read.withColumn("usual", usual).withColumns(
        {
            "quantity_sold": F.coalesce("quantity_sold", "other.quantity"),
            "unit_price": F.coalesce("unit_price", "other.price"),
        }
    )
    keys = ["batch", *RECORD_FIELDS]
    cleaned = clean(rows.groupBy(*keys).agg(F.max("usual").alias("usual")))
    sales = cleaned.groupBy(*keys).agg(F.max("usual").alias("counted"), F.count("*").cast("int").alias("n"))
    return sales.where("NOT counted").select(*keys, F.explode(F.sequence(F.lit(1), "n"))).select(*keys)
