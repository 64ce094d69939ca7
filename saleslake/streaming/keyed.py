"""Replay-safe result tables for streaming aggregates.

A streaming aggregate in update mode emits, per micro-batch, the groups
whose values changed.  ``write_updates`` stores each micro-batch's changed
rows under ``<root>/batch_id=<n>``, replacing that folder if the micro-batch
is replayed after a failure; ``current_rows`` reads the table as of the last
update of every key.  Together they form an upsert table on plain Parquet
whose content does not depend on replays or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.session import path_exists


def write_updates(updates: DataFrame, root: str, batch_id: int) -> None:
    """Store one micro-batch's changed rows; a replay replaces them."""
    updates.write.mode("overwrite").parquet(f"{root}/batch_id={int(batch_id)}")


def current_rows(
    spark: SparkSession, root: str, keys: list[str], schema: str | None = None, before_batch: int | None = None
) -> DataFrame:
    """The latest stored row of every key, optionally as of before a micro-batch."""
    if not path_exists(spark, root):
        if schema is None:
            raise ValueError(f"no updates stored under {root}")
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(root)
    if before_batch is not None:
        stored = stored.where(F.col("batch_id") < int(before_batch))
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return stored.withColumn("_k", F.row_number().over(newest)).where("_k = 1").drop("_k", "batch_id")
