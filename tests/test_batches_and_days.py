"""Batch discovery by name and the newest Silver day by number."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from saleslake.sources.raw import list_raw_batches, pick_latest_batch, require_rows
from saleslake.sources.silver import latest_day, read_silver_day
from saleslake.session import new_run_dir
from saleslake.sinks.silver import replace_batches

PATHS = [
    "raw/sales/sales_20250930_120000.json",
    "raw/sales/sales_20251001_060000/part-00000.json",
    "raw/sales/sales_20251001_060000/part-00001.json",
    "raw/sales/sales_20250909_080000.json",
    "raw/sales/notes.txt",
    "raw/sales/archive/other.json",
    "raw/sales/sales_latest.json",
    "raw/sales/sales_20251301_250000.json",
    "raw/sales/sales_20250230_000000.json",
    "raw/sales/_tmp/sales_20250930_120002.json.part",
    "raw/sales/SALES_20250101_000000.json",
]


def lines(spark, paths):
    return spark.createDataFrame([(p, 1, "{}") for p in paths], "source_file string, line_no bigint, line string")


def test_only_batch_files_are_listed(spark):
    got = {r["batch"]: r for r in list_raw_batches(lines(spark, PATHS)).collect()}
    assert set(got) == {"sales_20250930_120000", "sales_20251001_060000", "sales_20250909_080000"}
    assert got["sales_20251001_060000"]["n_files"] == 2
    assert got["sales_20251001_060000"]["is_directory"] is True
    assert got["sales_20250930_120000"]["is_directory"] is False
    assert got["sales_20250930_120000"]["batch_ts"] == dt.datetime(2025, 9, 30, 12, 0, 0)


def test_latest_batch_is_by_stamp(spark):
    # The October batch wins even if September's file landed later.
    latest = pick_latest_batch(list_raw_batches(lines(spark, PATHS))).collect()
    assert [r["batch"] for r in latest] == ["sales_20251001_060000"]


def test_no_batch_is_an_error(spark):
    with pytest.raises(ValueError):
        require_rows(list_raw_batches(lines(spark, ["raw/sales/notes.txt"])), "raw sales batch")


def _silver(spark, days):
    rows = [("b%d" % i, f"t{i}", y, m, d) for i, (y, m, d) in enumerate(days)]
    df = spark.createDataFrame(rows, "batch string, transaction_id string, sales_year int, sales_month int, sales_day int")
    from saleslake.schemas import RECORD_FIELDS

    for f in RECORD_FIELDS:
        if f not in df.columns:
            df = df.withColumn(f, F.lit(None).cast("date" if f == "date" else "int" if f == "quantity_sold" else "double" if f in ("unit_price", "total_amount") else "string"))
    df = df.withColumn("ingested_at", F.make_timestamp("sales_year", "sales_month", "sales_day", F.lit(1), F.lit(0), F.lit(0)))
    path = new_run_dir(spark, "test_silver") + "/sales"
    replace_batches(df, path)
    return path


@pytest.mark.parametrize(
    "days,expected",
    [
        ([(2025, 9, 30), (2025, 10, 1)], (2025, 10, 1)),
        ([(2025, 10, 9), (2025, 10, 10)], (2025, 10, 10)),
        ([(2024, 12, 31), (2025, 1, 2)], (2025, 1, 2)),
    ],
)
def test_latest_day_compares_numbers(spark, days, expected):
    assert latest_day(spark, _silver(spark, days)) == expected


def test_day_read_prunes_partitions(spark):
    path = _silver(spark, [(2025, 9, 30), (2025, 10, 1), (2025, 10, 1)])
    day = read_silver_day(spark, path, (2025, 10, 1))
    assert day.count() == 2
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sales_day" in plan


def test_incremental_refine_adds_only_new_batches(spark, sf001):
    from saleslake.plans.refine import refine_every_batch
    from saleslake.sources.silver import read_silver, silver_batches
    from saleslake.sources.tables import object_arrivals, sales_lines

    lines, notices = sales_lines(spark, sf001), object_arrivals(spark, sf001)
    full = new_run_dir(spark, "silver_full") + "/sales"
    refine_every_batch(lines, notices, full)
    part = new_run_dir(spark, "silver_part") + "/sales"
    first = lines.where(~F.col("source_file").contains("sales_20251010"))
    refine_every_batch(first, notices, part, only_new=True)
    before = set(silver_batches(spark, part))
    refine_every_batch(lines, notices, part, only_new=True)
    refine_every_batch(lines, notices, part, only_new=True)
    assert set(silver_batches(spark, part)) - before == {b for b in silver_batches(spark, full)} - before
    key = lambda df: sorted(map(str, df.collect()))
    assert key(read_silver(spark, part)) == key(read_silver(spark, full))


def test_incremental_refine_reads_a_part_that_lands_later(spark):
    import datetime as dt

    from saleslake.plans.refine import refine_every_batch
    from saleslake.sources.silver import read_silver

    # Two made-up sales in two parts of one batch.
    sale = '{"transaction_id":"%s","date":"2025-10-01","store_id":"S1","product_id":"P1","customer_id":"C1","quantity_sold":1,"unit_price":2.5}'
    names = [f"raw/sales/sales_20251001_120000/part-0000{k}.json" for k in (1, 2)]
    lines = spark.createDataFrame([(n, 1, sale % n[-6]) for n in names], "source_file string, line_no long, line string")
    at = dt.datetime(2025, 10, 1, 12, 5)
    notices = spark.createDataFrame(
        [(n, at + dt.timedelta(minutes=k)) for k, n in enumerate(names)], "object_path string, arrived_at timestamp"
    )
    path = new_run_dir(spark, "silver_late_part") + "/sales"
    early = lambda df, c: df.where(F.col(c) == names[0])
    refine_every_batch(early(lines, "source_file"), early(notices, "object_path"), path, only_new=True)
    assert read_silver(spark, path).count() == 1
    refine_every_batch(lines, notices, path, only_new=True)
    assert read_silver(spark, path).count() == 2
