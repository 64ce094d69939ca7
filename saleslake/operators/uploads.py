"""What an upload that was later replaced held, compared with the final one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.clean import clean, dedup_exact
from saleslake.schemas import RECORD_FIELDS
from saleslake.sources.raw import parse_raw_lines


def upload_changes(first: DataFrame, final: DataFrame) -> DataFrame:
    """Clean sales that one version of a file holds more often than the other.

    Both tables hold ``source_file, line_no, line``.  Each version is cleaned on its own.
    Every row counts 1 in the final version and -1 in the first, so versions of any size are
    compared by one sum per distinct sale.  Rows are ``added`` or ``removed`` ``n_rows`` times.
    """
    signed = None
    for lines, sign in ((first, -1), (final, 1)):
        rows = clean(dedup_exact(parse_raw_lines(lines), ["source_file"])).withColumn("sign", F.lit(sign))
        signed = rows if signed is None else signed.unionByName(rows)
    changes = signed.groupBy("source_file", *RECORD_FIELDS).agg(F.sum("sign").alias("n")).where("n <> 0")
    change = F.when(F.col("n") > 0, "added").otherwise("removed")
    return changes.select("source_file", change.alias("change"), F.abs("n").alias("n_rows"), *RECORD_FIELDS)


def replaced_upload_impact(replaced: DataFrame, final: DataFrame) -> DataFrame:
    """The changes between the first upload of each replaced file and its final lines."""
    times = replaced.groupBy("source_file").agg(F.min("written_at").alias("written_at"))
    columns = ["source_file", "line_no", "line"]
    first = replaced.join(times, ["source_file", "written_at"], "left_semi").select(*columns)
    return upload_changes(first, final.join(times, "source_file", "left_semi").select(*columns))
