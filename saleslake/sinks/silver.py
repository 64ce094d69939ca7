"""Writers of the Silver layer: partitioned Parquet.

Two layouts exist.  The latest-batch refine appends to a table partitioned
by ingestion day only, the scheduled pipeline's layout; a rerun therefore
appends again.  The every-batch refine adds the batch as the last partition
level and overwrites partitions dynamically, so rewriting a batch replaces
exactly its own rows and a replay adds nothing.  The streaming ingest keeps
each batch in its own folder (batch first, then day) and replaces the folder
whole, since a late part can move a batch to another ingestion day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from saleslake.schemas import PARTITION_COLUMNS


def append_by_day(df: DataFrame, path: str) -> None:
    """Append rows to Silver partitioned by sales_year/sales_month/sales_day.

    Rows are rebalanced on the day first, so a day gets a few well-sized
    files rather than one per upstream task.
    """
    df.hint("rebalance", *PARTITION_COLUMNS).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def replace_batches(df: DataFrame, path: str) -> None:
    """Write rows partitioned by day and batch, replacing only the partitions written.

    Rows are first rebalanced on the partition columns: adaptive execution
    groups each (day, batch) into few tasks, splits a large batch into
    size-bounded pieces and merges small ones, so each partition gets a few
    well-sized files instead of one small file from every upstream task.
    """
    (
        df.hint("rebalance", *PARTITION_COLUMNS, "batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS, "batch")
        .parquet(path)
    )
