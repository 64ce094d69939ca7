"""Exact money arithmetic for reports.

Amounts are stored as doubles already rounded to cents.  Reports sum them as
``DECIMAL(18,2)`` so that totals are exact; a NaN or infinite amount does not
convert and therefore adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def as_money(amount: Column) -> Column:
    """An amount as DECIMAL(18,2); null when it is NaN, infinite or too large."""
    return amount.try_cast(MONEY)


def revenue(amount: Column) -> Column:
    """Aggregate: exact sum of the finite amounts, 0 when there is none."""
    return F.coalesce(F.sum(as_money(amount)), F.lit(0)).cast(MONEY)


def money_sum(money: Column) -> Column:
    """Aggregate: sum of values already in DECIMAL(18,2), kept at that type."""
    return F.coalesce(F.sum(money), F.lit(0)).cast(MONEY)
