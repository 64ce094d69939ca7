"""Jobs over Silver, Gold and the warehouse.

Silver is built from the raw tables by ``refine_every_batch`` into a fresh
folder below the session's shared folder; the Silver, Gold and warehouse
queries then read it exactly as the scheduled pipeline does: the newest
ingestion day is chosen by number and read with partition pruning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import dimensions
from saleslake.operators import star as star_ops
from saleslake.plans.model import counts_frame, model_latest_day as run_model
from saleslake.plans.publish import publish_warehouse as run_publish
from saleslake.plans.refine import StageCounts, batch_arrivals, batch_files, refine_every_batch as run_refine_all
from saleslake.plans.refine import refine_latest_batch as run_refine_latest
from saleslake.schemas import PARTITION_COLUMNS, RECORD_FIELDS, STAR_TABLES
from saleslake.session import fresh_database, new_run_dir, use_utc
from saleslake.sinks.gold import write_gold_table
from saleslake.sources.gold import read_gold
from saleslake.sources.silver import latest_day, list_silver_days as days_of, read_silver, read_silver_day as day_rows
from saleslake.sources.tables import object_arrivals, sales_lines


def build_silver(spark: SparkSession, root: str, counts: StageCounts | None = None) -> str:
    """Refine every batch of the raw tables into a new Silver folder; return its path."""
    use_utc(spark)
    path = new_run_dir(spark, "silver") + "/sales"
    run_refine_all(sales_lines(spark, root), object_arrivals(spark, root), path, counts)
    return path


def build_newest_day(spark: SparkSession, root: str) -> str:
    """Refine only the batches of the newest ingestion day into a new Silver folder; return its path.

    A day whose rows are all rejected is no day of Silver, so the day before it follows then.
    """
    use_utc(spark)
    lines, notices = sales_lines(spark, root), object_arrivals(spark, root)
    listed = new_run_dir(spark, "batch_days")
    days = batch_arrivals(lines, notices).select("batch", F.to_date("arrived_at").alias("day"))
    batch_files(lines).join(days, "batch").write.parquet(listed)
    files = spark.read.parquet(listed)
    for (day,) in files.select("day").distinct().orderBy(F.desc("day")).toLocalIterator():
        path = new_run_dir(spark, "silver_day") + "/sales"
        of_day = files.where(F.col("day") == day).select("source_file")
        run_refine_all(lines.join(of_day, "source_file", "left_semi"), notices, path)
        if not read_silver(spark, path).isEmpty():
            return path
    raise ValueError("Silver holds no rows")


def _latest_day_rows(spark: SparkSession, root: str) -> DataFrame:
    path = build_newest_day(spark, root)
    return day_rows(spark, path, latest_day(spark, path))


def refine_every_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every batch's clean rows, stamped with the batch's arrival, as written to Silver."""
    path = build_silver(spark, root)
    return read_silver(spark, path).select("batch", *RECORD_FIELDS, "ingested_at", *PARTITION_COLUMNS)


def refine_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The newest batch's clean rows as appended to a fresh Silver table."""
    use_utc(spark)
    path = new_run_dir(spark, "silver_latest") + "/sales"
    run_refine_latest(sales_lines(spark, root), object_arrivals(spark, root), path)
    return read_silver(spark, path, with_batch=False).select(*RECORD_FIELDS, "ingested_at", *PARTITION_COLUMNS)


def list_silver_days(spark: SparkSession, root: str) -> DataFrame:
    """Ingestion days in Silver with row and batch counts; empty Silver fails."""
    path = build_silver(spark, root)
    days = days_of(read_silver(spark, path))
    if days.isEmpty():
        raise ValueError("Silver holds no rows")
    return days


def pick_latest_day(spark: SparkSession, root: str) -> DataFrame:
    path = build_newest_day(spark, root)
    y, m, d = latest_day(spark, path)
    silver = day_rows(spark, path, (y, m, d))
    return silver.agg(F.count("*").alias("n_rows"), F.countDistinct("batch").alias("n_batches")).select(
        F.lit(y).alias("sales_year"), F.lit(m).alias("sales_month"), F.lit(d).alias("sales_day"), "n_rows", "n_batches"
    )


def read_silver_day(spark: SparkSession, root: str) -> DataFrame:
    """All Silver rows of the newest ingestion day, read from its partitions only."""
    return _latest_day_rows(spark, root)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.fact_sales(_latest_day_rows(spark, root))


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.dim_store(_latest_day_rows(spark, root))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.dim_product(_latest_day_rows(spark, root))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return star_ops.dim_customer(_latest_day_rows(spark, root))


def star_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales, units and revenue by store city and product category."""
    star = star_ops.build_star(_latest_day_rows(spark, root))
    return star_ops.star_report(star["fact_sales"], star["dim_store"], star["dim_product"])


def model_latest_day(spark: SparkSession, root: str) -> DataFrame:
    """Write the newest day's star as Gold CSV; one row per table with its count."""
    silver = build_newest_day(spark, root)
    gold = new_run_dir(spark, "gold")
    counts = run_model(spark, silver, gold)
    return counts_frame(spark, counts, STAR_TABLES, "table_name")


def _differences(written: DataFrame, back: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between two tables, as a one-row count."""
    signed = written.withColumn("_d", F.lit(1)).unionByName(back.withColumn("_d", F.lit(-1)))
    cols = [c for c in signed.columns if c != "_d"]
    return (
        signed.groupBy(*cols)
        .agg(F.sum("_d").alias("_d"))
        .where(F.col("_d") != 0)
        .agg(F.count("*").alias("n"))
    )


def gold_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the star as CSV, read it back typed and check nothing changed.

    Fails if any of the four tables differs from what was written; returns
    the customer dimension as read back.
    """
    star = star_ops.build_star(_latest_day_rows(spark, root))
    gold = new_run_dir(spark, "gold_roundtrip")
    for table in STAR_TABLES:
        write_gold_table(star[table], gold, table)
    back = {t: read_gold(spark, gold, t) for t in STAR_TABLES}
    checks = reduce(
        lambda a, b: a.unionByName(b),
        [_differences(star[t], back[t]).select(F.lit(t).alias("t"), "n") for t in STAR_TABLES],
    )
    bad = [r for r in checks.collect() if r["n"] > 0]
    if bad:
        raise ValueError("CSV round trip changed rows: " + ", ".join(f"{r['t']}: {r['n']}" for r in bad))
    return back["dim_customer"]


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten stores of the newest day's store dimension, in key order."""
    return star_ops.preview(star_ops.dim_store(_latest_day_rows(spark, root)), "store_id", 10)


def star_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the star's key and row-count rules; all zero when sound."""
    silver_day = _latest_day_rows(spark, root)
    return star_ops.integrity_checks(star_ops.build_star(silver_day), silver_day)


def _gold(spark: SparkSession, root: str) -> tuple[str, dict[str, int]]:
    silver = build_newest_day(spark, root)
    gold = new_run_dir(spark, "gold")
    return gold, run_model(spark, silver, gold)


def _warehouse(spark: SparkSession) -> str:
    return fresh_database(spark, "sales_wh", new_run_dir(spark, "warehouse"))


def publish_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the Gold star into fresh warehouse tables; counts after loading."""
    gold, counts = _gold(spark, root)
    return run_publish(spark, gold, _warehouse(spark), expected_fact_rows=counts["silver_day_rows"])


def publish_fact_append(spark: SparkSession, root: str) -> DataFrame:
    """Publish once, then load the fact again keeping its rows; dimensions replaced."""
    gold, counts = _gold(spark, root)
    db = _warehouse(spark)
    run_publish(spark, gold, db, expected_fact_rows=counts["silver_day_rows"])
    return run_publish(spark, gold, db, truncate_fact=False, expected_fact_rows=counts["silver_day_rows"])


def run_all_stages(spark: SparkSession, root: str) -> DataFrame:
    """Refine the newest batch, model its day and publish, from empty stores."""
    use_utc(spark)
    silver = new_run_dir(spark, "silver_latest") + "/sales"
    refined = run_refine_latest(sales_lines(spark, root), object_arrivals(spark, root), silver)
    gold = new_run_dir(spark, "gold")
    modelled = run_model(spark, silver, gold, with_batch=False)
    loaded = {
        r["table_name"]: r["n_rows"]
        for r in run_publish(spark, gold, _warehouse(spark), expected_fact_rows=modelled["silver_day_rows"]).collect()
    }
    counts = {
        "raw_rows": refined.rows_read,
        "clean_rows": refined.rows_kept,
        "silver_day_rows": modelled["silver_day_rows"],
        "fact_rows": loaded["fact_sales"],
        "dim_store_rows": loaded["dim_store"],
        "dim_product_rows": loaded["dim_product"],
        "dim_customer_rows": loaded["dim_customer"],
    }
    return counts_frame(spark, counts, list(counts), "stage")


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows at each layer, counted while refine and model run."""
    counts = StageCounts()
    silver = build_silver(spark, root, counts)
    gold = new_run_dir(spark, "gold")
    modelled = run_model(spark, silver, gold)
    values = {
        "raw_lines": counts.get("parsed_rows"),
        "parsed_rows": counts.get("parsed_rows"),
        "deduplicated_rows": counts.get("deduplicated_rows"),
        "clean_rows": counts.get("clean_rows"),
        "silver_day_rows": modelled["silver_day_rows"],
        "fact_rows": modelled["fact_sales"],
    }
    return counts_frame(spark, values, list(values), "stage")


def dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every ingestion day's customer dimension into a persistent table."""
    silver = build_silver(spark, root)
    days = dimensions.customer_days(read_silver(spark, silver))
    target = new_run_dir(spark, "customer_dimension")
    return dimensions.merge_customer_days(spark, days, target)


def warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Columns and declared types of the warehouse tables after a publish."""
    gold, counts = _gold(spark, root)
    db = _warehouse(spark)
    run_publish(spark, gold, db, expected_fact_rows=counts["silver_day_rows"])
    rows = []
    for table in STAR_TABLES:
        for r in spark.sql(f"DESCRIBE TABLE `{db}`.`{table}`").collect():
            if r["col_name"] and not r["col_name"].startswith("#"):
                rows.append((table, r["col_name"], r["data_type"]))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")
