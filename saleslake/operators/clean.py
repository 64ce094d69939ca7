"""Cleaning rules that turn parsed raw rows into Silver rows.

Order matters and follows the feed's rules:

1. exact duplicates are removed within one batch (all fourteen parsed fields,
   nulls equal, text compared exactly), before anything else;
2. rows missing a key (``transaction_id``, ``store_id``, ``product_id``,
   ``customer_id``) are dropped; empty strings count as present;
3. rows whose quantity or price is null or not above 0 are dropped
   (NaN and infinity pass);
4. the total is recomputed as quantity x price, rounded half-up to cents;
5. the sale date is read strictly as ``yyyy-MM-dd``; a bad date becomes null
   and the row stays.

Duplicate removal is a full-row aggregate: Spark combines copies map-side
before the shuffle, so a group of copies of any size never lands whole in
one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.schemas import KEY_FIELDS, RECORD_FIELDS

DATE_FORMAT = "yyyy-MM-dd"

# Rejection reasons, in the order the rules are applied.
REASONS = ["null_key", "bad_quantity", "bad_price"]


def dedup_exact(
    parsed: DataFrame, group: list[str] | None = None, keep_position: bool = False
) -> DataFrame:
    """Distinct rows of ``group`` plus the fourteen fields (default group: batch).

    With ``keep_position`` each distinct row also carries ``position``, the
    smallest ``(source_file, line_no)`` among its copies, which identifies
    the surviving line within its batch.
    """
    cols = (group if group is not None else ["batch"]) + RECORD_FIELDS
    if not keep_position:
        return parsed.select(*cols).dropDuplicates()
    return parsed.groupBy(*cols).agg(F.min(F.struct("source_file", "line_no")).alias("position"))


def conform(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Convert columns to their declared types; a value that does not convert is null."""
    types = types or {"quantity_sold": "int", "unit_price": "double"}
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def require_keys(df: DataFrame, keys: list[str] = KEY_FIELDS) -> DataFrame:
    """Drop rows missing any key; empty strings count as present."""
    return df.dropna(subset=keys)


def keep_positive(df: DataFrame) -> DataFrame:
    """Keep rows whose quantity and price are above 0 (NaN passes, null does not)."""
    return df.where(good_quantity() & good_price())


def with_total(df: DataFrame) -> DataFrame:
    """Replace the total with quantity x price rounded half-up to cents."""
    return df.withColumn("total_amount", recomputed_total())


def parse_date(df: DataFrame, column: str = "date") -> DataFrame:
    """Read the sale date strictly as yyyy-MM-dd; a bad date becomes null."""
    return df.withColumn(column, sale_date(F.col(column)))


def has_keys(keys: list[str] = KEY_FIELDS) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def good_quantity() -> Column:
    return F.coalesce(F.col("quantity_sold") > 0, F.lit(False))


def good_price() -> Column:
    # Spark orders NaN above every number, so NaN passes "> 0" as intended.
    return F.coalesce(F.col("unit_price") > 0, F.lit(False))


def rejection_reason() -> Column:
    """The first rule a row breaks, or null when it is kept."""
    return (
        F.when(~has_keys(), F.lit("null_key"))
        .when(~good_quantity(), F.lit("bad_quantity"))
        .when(~good_price(), F.lit("bad_price"))
    )


def passes_rules() -> Column:
    return has_keys() & good_quantity() & good_price()


def recomputed_total() -> Column:
    """Quantity x price rounded half-up to 2 decimals; NaN stays NaN."""
    return F.round(F.col("quantity_sold") * F.col("unit_price"), 2)


def sale_date(text: Column) -> Column:
    """A date read strictly as yyyy-MM-dd with a valid calendar day, else null."""
    return F.try_to_date(text, DATE_FORMAT)


def finish(kept: DataFrame) -> DataFrame:
    """Recompute totals and parse dates of rows that passed the rules."""
    return kept.withColumns(
        {"total_amount": recomputed_total(), "date": sale_date(F.col("date"))}
    )


def clean(deduplicated: DataFrame) -> DataFrame:
    """Apply the key, quantity and price rules, then recompute and parse."""
    return finish(deduplicated.where(passes_rules()))


def rejected(deduplicated: DataFrame) -> DataFrame:
    """Deduplicated rows that cleaning drops, with the first rule each breaks."""
    cols = deduplicated.columns
    extra = [c for c in cols if c not in RECORD_FIELDS]
    return (
        deduplicated.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(*extra, "reason", *RECORD_FIELDS)
    )
