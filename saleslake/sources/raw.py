"""The raw (Bronze) layer: landed files as lines, batches and parsed records.

Raw input is handled as a table of lines ``(source_file, line_no, line)``:
one row per line of a landed object, with the object's path relative to the
lake root.  ``read_landed_files`` builds that table from files on any
Hadoop-compatible store; a lake that already keeps its landed lines in a
table reads that table instead.  Every other function takes the lines as a
DataFrame, so batch and streaming jobs share one code path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions.batches import batch_of_path, is_directory_part, stamp_time
from saleslake.functions.json_lines import guard_non_finite, is_json_object, own_number_text, record_struct
from saleslake.schemas import NUMERIC_FIELDS, RECORD_FIELDS
from saleslake.session import hadoop_fs

LINE_COLUMNS = ["source_file", "line_no", "line"]


def relative_path(spark: SparkSession, file_path, lake_root: str):
    """A file's path relative to the lake root, from Spark's file metadata.

    Scheme and authority are dropped and percent-escapes decoded, so the
    result matches object keys such as ``raw/sales/sales_<stamp>.json``.
    """
    fs, root = hadoop_fs(spark, lake_root)
    root_path = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    bare = F.url_decode(F.regexp_replace(file_path, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", ""))
    return F.when(bare.startswith(root_path), F.substring(bare, len(root_path) + 1, 1 << 30))


def read_landed_files(
    spark: SparkSession, lake_root: str, prefix: str = "raw/sales", with_time: bool = False
) -> DataFrame:
    """Lines of every file under ``lake_root/prefix`` with 1-based line numbers.

    With ``with_time`` each line also has ``written_at``, when its file was last written.

    Files are split across tasks as usual.  A line's number is its position
    within its split plus the line count of the file's earlier splits, so no
    file is ever funnelled through one task.  Positions within a split come
    from the scan order, which ``monotonically_increasing_id`` preserves.
    """
    root = lake_root.rstrip("/")
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(f"{root}/{prefix.strip('/')}")
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            *([F.col("_metadata.file_modification_time").alias("written_at")] if with_time else []),
        )
    )
    in_block = Window.partitionBy("file_path", "block_start").orderBy("row_id")
    numbered = text.withColumn("pos", F.row_number().over(in_block))
    block_sizes = numbered.groupBy("file_path", "block_start").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_sizes.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return numbered.join(offsets, ["file_path", "block_start"]).select(
        relative_path(spark, F.col("file_path"), root).alias("source_file"),
        (F.col("offset") + F.col("pos")).cast("bigint").alias("line_no"),
        "line",
        *(["written_at"] if with_time else []),
    )


def once(expr) -> "F.Column":
    """Evaluate ``expr`` once per row, behind an optimizer barrier.

    The value is produced by a generator (``explode`` of a one-element
    array).  Catalyst never pushes predicates below a generator or copies its
    expression into them, so an expensive expression such as a JSON parse is
    computed exactly once per row however many later filters and projections
    read its fields.
    """
    return F.explode(F.array(expr))


def with_batch(lines: DataFrame) -> DataFrame:
    """Keep non-empty lines of batch files and tag each with its batch name.

    The name is computed in a projection, where repeated subexpressions are
    evaluated once, and then passed through a generator so the filter on it
    is not rewritten into a second evaluation.
    """
    named = lines.where(F.col("line") != "").withColumn("_batch", batch_of_path(F.col("source_file")))
    tagged = named.select(*lines.columns, once(F.col("_batch")).alias("batch"))
    return tagged.where(F.col("batch").isNotNull())


def parse_lines(tagged: DataFrame, keep: list[str]) -> DataFrame:
    """Parse each line of ``tagged`` once; keep ``keep`` columns and add the record.

    Adds the fourteen record fields and ``readable`` (the line was a JSON
    object).
    """
    parsed = tagged.select(*keep, "line", once(record_struct(F.col("line"))).alias("rec"))
    fields = []
    for name in RECORD_FIELDS:
        value = F.col(f"rec.{name}")
        if name in ("unit_price", "total_amount"):
            value = guard_non_finite(F.col("line"), value, name)
        elif name not in NUMERIC_FIELDS:
            value = own_number_text(F.col("line"), value, name)
        fields.append(value.alias(name))
    return parsed.select(*keep, F.col("rec").isNotNull().alias("readable"), *fields)


def list_raw_batches(lines: DataFrame) -> DataFrame:
    """One row per batch: ``batch, batch_ts, n_files, is_directory``.

    Only distinct file paths are examined, so this reads one column of the
    line table and aggregates a handful of rows per file.
    """
    files = lines.select("source_file").distinct()
    return (
        files.withColumn("batch", batch_of_path(F.col("source_file")))
        .where(F.col("batch").isNotNull())
        .groupBy("batch")
        .agg(
            F.count("*").alias("n_files"),
            F.max(is_directory_part(F.col("source_file"))).alias("is_directory"),
        )
        .select(
            "batch",
            stamp_time(F.col("batch")).alias("batch_ts"),
            F.col("n_files").cast("bigint"),
            "is_directory",
        )
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail with a clear error when ``df`` has no row; return it unchanged."""
    if df.isEmpty():
        raise ValueError(f"no {what} found")
    return df


def pick_latest_batch(batches: DataFrame) -> DataFrame:
    """The batch with the greatest stamp, ties going to the greater name."""
    return batches.orderBy(F.desc("batch_ts"), F.desc("batch")).limit(1)


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """One row per non-empty line of a batch file, with the parsed record.

    Columns: ``batch, source_file, line_no`` and the fourteen record fields.
    A line that is not a JSON object gives a row whose fields are all null.
    """
    return parse_with_readability(lines).drop("readable")


def parse_with_readability(lines: DataFrame) -> DataFrame:
    """Parsed rows plus ``readable``: whether the line was a JSON object."""
    keep = ["batch", "source_file", "line_no"]
    parsed = parse_lines(with_batch(lines), keep)
    return parsed.select(*keep, "readable", *RECORD_FIELDS)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-empty batch lines that are not JSON objects, with their location."""
    tagged = with_batch(lines)
    return tagged.where(~is_json_object(F.col("line"))).select("batch", "source_file", "line_no", "line")
