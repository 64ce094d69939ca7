"""The error terms that the pipeline's log alarm counts.

A log line is an error line when its message contains any of the terms as a
case-sensitive substring.  A line with several terms is still one error line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error terms of the log metric filter, matched case-sensitively as substrings.
ERROR_TERMS = ["ERROR", "Error", "Exception", "Failed", "RuntimeError"]


def has_term(message: Column, term: str) -> Column:
    return F.coalesce(message.contains(term), F.lit(False))


def is_error_line(message: Column, terms: list[str] = ERROR_TERMS) -> Column:
    """True when the message holds at least one of the terms."""
    return reduce(lambda a, b: a | b, [has_term(message, t) for t in terms])
