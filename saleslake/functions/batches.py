"""Batch names and stamps read from raw object paths.

A batch is either a file ``sales_YYYYMMDD_HHMMSS.json`` or a directory
``sales_YYYYMMDD_HHMMSS/`` of ``*.json`` part files.  The stamp is the batch's
UTC time and must be a real date and time.  Matching is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyyMMdd_HHmmss"


def stamp_time(batch: Column) -> Column:
    """UTC time of a batch name ``sales_YYYYMMDD_HHMMSS``; null if not a real time."""
    stamp = F.substring(batch, 7, 15)
    return F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit(STAMP_FORMAT + "X"))


def _valid_stamp(name: Column) -> Column:
    """True when ``sales_YYYYMMDD_HHMMSS`` holds a real date and time.

    Built from integer parts and a calendar check, which is much cheaper per
    row than parsing with a date-time formatter.
    """

    def part(start: int, length: int) -> Column:
        return F.substring(name, start, length).cast("int")

    secs = part(20, 2)
    ts = F.try_make_timestamp(part(7, 4), part(11, 2), part(13, 2), part(16, 2), part(18, 2), secs, F.lit("UTC"))
    return ts.isNotNull() & (secs < 60)


# The last path segment of a batch file, and the name of a batch folder.
BATCH_FILE_NAME = r"^sales_[0-9]{8}_[0-9]{6}\.json$"
BATCH_DIR_NAME = r"^sales_[0-9]{8}_[0-9]{6}$"


def batch_of_path(path: Column) -> Column:
    """The batch a path belongs to, or null when the path is not part of a batch.

    Only the last two path segments are examined, with anchored patterns,
    so the cost per row does not grow with the length of the path.
    """
    last = F.substring_index(path, "/", -1)
    parent = F.when(path.contains("/"), F.substring_index(F.substring_index(path, "/", -2), "/", 1))
    as_file = F.when(last.rlike(BATCH_FILE_NAME), F.substring(last, 1, 21))
    as_part = F.when(last.endswith(".json") & parent.rlike(BATCH_DIR_NAME), parent)
    name = F.coalesce(as_file, as_part)
    return F.when(_valid_stamp(name), name)


def is_directory_part(path: Column) -> Column:
    """True when the path is a part file of a directory batch."""
    last = F.substring_index(path, "/", -1)
    parent = F.when(path.contains("/"), F.substring_index(F.substring_index(path, "/", -2), "/", 1))
    return ~F.coalesce(last.rlike(BATCH_FILE_NAME), F.lit(False)) & F.coalesce(
        last.endswith(".json") & parent.rlike(BATCH_DIR_NAME), F.lit(False)
    )


def batch_file_name(ts: Column) -> Column:
    """Object name ``sales_<YYYYMMDD_HHMMSS>.json`` for a batch time, in UTC."""
    return F.concat(F.lit("sales_"), F.date_format(ts, STAMP_FORMAT), F.lit(".json"))
