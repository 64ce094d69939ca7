"""Object-created notices: object state, re-uploads, batch arrival and skips.

Notices are delivered at least once, so copies share a ``notice_id``.  The
time-ordered questions (which batch was newest when a refine run started,
which batch landed out of order) are answered with running aggregates over
one time-sorted stream of events instead of pairwise range joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions.batches import batch_of_path
from saleslake.schemas import PARTITION_COLUMNS
from saleslake.session import path_exists

NOTICE_COLUMNS = ["notice_id", "object_path", "size_bytes", "arrived_at", "etag"]


def _latest_notice():
    # The latest notice: greatest arrived_at, ties going to the greater notice_id.
    return F.max(F.struct("arrived_at", "notice_id", "size_bytes", "etag")).alias("latest")


def object_state(notices: DataFrame) -> DataFrame:
    """Current state of every object: its latest notice and distinct writes."""
    return notices.groupBy("object_path").agg(
        _latest_notice(), F.countDistinct("notice_id").alias("n_writes")
    ).select(
        "object_path",
        F.col("latest.size_bytes").alias("size_bytes"),
        F.col("latest.etag").alias("etag"),
        F.col("latest.arrived_at").alias("arrived_at"),
        "n_writes",
    )


def upsert_object_state(
    spark: SparkSession, notices: DataFrame, target_dir: str, previous_dir: str | None = None
) -> DataFrame:
    """Merge notices into the object-state table and return the new state.

    The table keeps every distinct notice it has seen (``<dir>/notices``) and
    the state derived from them (``<dir>/state``).  A notice already present
    is ignored, so applying notices again, or in another order, leaves the
    same state.  Each merge writes a new folder ``target_dir`` next to the
    ``previous_dir`` it extends, so a failed merge never damages the last
    good state.
    """
    incoming = notices.select(*NOTICE_COLUMNS).dropDuplicates(["notice_id"])
    if previous_dir is not None and path_exists(spark, f"{previous_dir}/notices"):
        seen = spark.read.parquet(f"{previous_dir}/notices")
        incoming = seen.unionByName(incoming.join(seen.select("notice_id"), "notice_id", "left_anti"))
    incoming.write.mode("overwrite").parquet(f"{target_dir}/notices")
    merged = spark.read.parquet(f"{target_dir}/notices")
    object_state(merged).write.mode("overwrite").parquet(f"{target_dir}/state")
    return spark.read.parquet(f"{target_dir}/state")


def reupload_audit(notices: DataFrame) -> DataFrame:
    """Objects written more than once, with how size and content changed."""
    return (
        notices.groupBy("object_path")
        .agg(
            F.countDistinct("notice_id").alias("n_writes"),
            F.count("*").alias("n_deliveries"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            F.countDistinct("size_bytes").alias("n_sizes"),
            F.countDistinct("etag").alias("n_etags"),
            _latest_notice(),
        )
        .where(F.col("n_writes") >= 2)
        .select(
            "object_path",
            "n_writes",
            "n_deliveries",
            "first_arrival",
            "last_arrival",
            "n_sizes",
            "n_etags",
            F.col("latest.size_bytes").alias("final_size"),
        )
    )


def batch_arrival_lag(batch_files: DataFrame, batches: DataFrame, notices: DataFrame) -> DataFrame:
    """Per batch: first and final arrival, lag behind its stamp, and order.

    ``batch_files`` maps ``batch`` to ``source_file``.  A batch is out of
    order when a batch with a later stamp had fully landed before it.
    """
    arrivals = (
        batch_files.join(notices.select(F.col("object_path").alias("source_file"), "arrived_at"), "source_file")
        .groupBy("batch")
        .agg(F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("final_arrival"))
    )
    lagged = batches.select("batch", "batch_ts").join(arrivals, "batch", "left").withColumn(
        "stamp_day", F.to_date("batch_ts")
    )
    # A batch is out of order when a later-stamped batch fully landed first.
    # Later batches of the same stamp day come from a window per day; later
    # days contribute their minimum through a running minimum over days, so
    # no window ever holds more than one day's batches or one row per day.
    same_day_later = Window.partitionBy("stamp_day").orderBy(F.desc("batch_ts"), F.desc("batch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = lagged.groupBy("stamp_day").agg(F.min("final_arrival").alias("day_min"))
    later_days = Window.orderBy(F.desc("stamp_day")).rowsBetween(Window.unboundedPreceding, -1)
    after_day = per_day.select("stamp_day", F.min("day_min").over(later_days).alias("later_days_min"))
    earliest_later = F.least(F.min("final_arrival").over(same_day_later), F.col("later_days_min"))
    return lagged.join(after_day, "stamp_day", "left").select(
        "batch",
        "batch_ts",
        "first_arrival",
        "final_arrival",
        ((F.unix_micros("final_arrival") - F.unix_micros("batch_ts")) / F.lit(1_000_000.0)).alias("lag_seconds"),
        F.coalesce(earliest_later < F.col("final_arrival"), F.lit(False)).alias("out_of_order"),
    )


def skipped_batches(lag: DataFrame, runs: DataFrame) -> DataFrame:
    """Batches no successful refine run processed, reading only the newest batch.

    Events are batch arrivals and refine starts, ordered by time with
    arrivals first on ties (a batch that landed at ``t`` is available at
    ``t``).  The running maximum of landed stamps at a refine start is the
    batch that run processed; the running count of starts gives the runs
    after an arrival.
    """
    refines = runs.where((F.col("stage") == "refine") & (F.col("status") == "SUCCEEDED"))
    landed = lag.where(F.col("final_arrival").isNotNull()).select(
        F.col("final_arrival").alias("t"),
        F.lit(0).alias("kind"),
        F.struct("batch_ts", "batch").alias("landed"),
        F.col("batch"),
    )
    starts = refines.select(
        F.col("started_at").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("struct<batch_ts:timestamp,batch:string>").alias("landed"),
        F.lit(None).cast("string").alias("batch"),
    )
    events = landed.unionByName(starts).withColumn("day", F.to_date("t"))
    # Running values within a day come from a window per day; each day's
    # carry-in (newest batch landed and starts seen on earlier days) comes
    # from running aggregates over one row per day.
    in_day = Window.partitionBy("day").orderBy("t", "kind", "batch").rowsBetween(Window.unboundedPreceding, 0)
    days = events.groupBy("day").agg(F.max("landed").alias("day_newest"), F.sum("kind").alias("day_starts"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = days.select(
        "day",
        F.max("day_newest").over(before).alias("newest_before"),
        F.coalesce(F.sum("day_starts").over(before), F.lit(0)).alias("starts_before"),
        F.sum("day_starts").over(every).alias("all_starts"),
    )
    timeline = events.join(carry, "day").select(
        "kind",
        "batch",
        F.greatest(F.max("landed").over(in_day), F.col("newest_before")).alias("newest"),
        (F.col("all_starts") - F.col("starts_before") - F.sum("kind").over(in_day)).alias("starts_after"),
    )
    processed = timeline.where((F.col("kind") == 1) & F.col("newest").isNotNull()).select(
        F.col("newest.batch").alias("batch")
    )
    arrivals = timeline.where(F.col("kind") == 0).select("batch", "starts_after")
    return (
        lag.join(processed, "batch", "left_anti")
        .join(arrivals, "batch", "left")
        .select("batch", "batch_ts", "final_arrival", F.col("starts_after").cast("bigint").alias("n_runs_after"))
    )


def batch_lineage(silver: DataFrame, lines: DataFrame, notices: DataFrame) -> DataFrame:
    """The raw files behind each batch in Silver, with their lines and latest notice.

    All three tables are reduced to a row per batch or file before they are joined.
    """
    held = silver.groupBy(*PARTITION_COLUMNS, "batch").agg(F.count("*").alias("silver_rows"))
    files = lines.groupBy("source_file").agg(F.count("*").alias("n_lines"))
    files = files.withColumn("batch", batch_of_path(F.col("source_file")))
    latest = notices.groupBy(F.col("object_path").alias("source_file")).agg(_latest_notice())
    return held.join(files, "batch").join(latest, "source_file", "left").select(
        *PARTITION_COLUMNS, "batch", "source_file", "n_lines", "latest.notice_id", "latest.arrived_at", "silver_rows"
    )
