"""Sketch accuracy against exact answers, seeded sampling and generated data."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from saleslake.jobs.raw import clean_rows
from saleslake.operators import sketches, synth
from saleslake.schemas import RECORD_FIELDS
from saleslake.session import new_run_dir
from saleslake.sources.raw import list_raw_batches, parse_raw_lines


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    return clean_rows(spark, sf001).persist()


def test_distinct_customers_within_tolerance(cleaned):
    est = sketches.approx_distinct_customers(cleaned)
    exact = (
        cleaned.where(F.col("date").isNotNull())
        .groupBy("store_id", F.trunc("date", "month").alias("month"))
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    rows = est.join(exact, ["store_id", "month"]).collect()
    assert rows
    for r in rows:
        if r["exact"] <= 100:
            assert r["n_customers_est"] == r["exact"]
        else:
            assert abs(r["n_customers_est"] - r["exact"]) <= 0.08 * r["exact"]


def test_price_quantiles_are_prices_of_the_right_rank(cleaned):
    got = {r["category"]: r for r in sketches.approx_price_quantiles(cleaned).collect()}
    prices = {}
    for r in cleaned.where(~F.isnan("unit_price")).select("category", "unit_price").collect():
        prices.setdefault(r["category"], []).append(r["unit_price"])
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert got[cat]["n_rows"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = got[cat][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cat, name)
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (cat, name)


def test_heavy_products(cleaned):
    rows = cleaned.select("product_id", "quantity_sold")
    total = sketches.total_units(rows)
    got = {r["product_id"]: r["units_est"] for r in sketches.heavy_products(rows, total).collect()}
    exact = {r["product_id"]: r["u"] for r in rows.groupBy("product_id").agg(F.sum("quantity_sold").alias("u")).collect()}
    for pid, units in exact.items():
        if units >= 0.01 * total:
            assert pid in got and abs(got[pid] - units) <= 0.001 * total
        if units < 0.009 * total:
            assert pid not in got


def test_sample_is_independent_of_partitioning(spark, cleaned):
    one = sketches.sample_rows(cleaned.repartition(3), 0.01, 7).collect()
    two = sketches.sample_rows(cleaned.repartition(11), 0.01, 7).collect()
    assert sorted(map(str, one)) == sorted(map(str, two))
    assert 0 < len(one) < cleaned.count() * 0.05


def test_generator_is_seeded_and_follows_the_distributions(spark):
    rows = 20000
    a = synth.generate_sales(spark, rows, seed=3)
    b = synth.generate_sales(spark, rows, seed=3).repartition(5)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(
        F.min("quantity_sold"), F.max("quantity_sold"), F.min("unit_price"), F.max("unit_price"),
        F.countDistinct("store_id"), F.min("date"), F.max("date"),
    ).first()
    assert stats[0] == 1 and stats[1] == 5 and stats[2] >= 1.0 and stats[3] <= 500.0 and stats[4] == 5
    assert stats[6] <= dt.date(2025, 11, 1) and stats[5] >= dt.date(2024, 11, 1)


def _within_four_se(k: int, n: int, p: float) -> bool:
    return abs(k / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_defect_rates(spark):
    n = 40000
    messy = synth.inject_defects(synth.generate_sales(spark, n, seed=5), ["_row"], seed=5)
    c = messy.agg(
        F.count_if("messy").alias("picked"),
        F.count_if(F.col("unit_price") == "FREE").alias("free"),
        F.count_if(F.col("messy") & F.col("customer_name").isNull()).alias("no_name"),
        F.count_if(F.col("quantity_sold") == -5).alias("negative"),
    ).first()
    assert _within_four_se(c["picked"], n, 0.05)
    assert _within_four_se(c["free"], c["picked"], 0.5)
    assert _within_four_se(c["no_name"], c["picked"], 0.5)
    assert _within_four_se(c["negative"], c["picked"], 0.3)


def test_landed_batch_reads_back_unchanged(spark):
    recs = synth.inject_defects(synth.generate_sales(spark, 500, seed=9), ["_row"], seed=9, ratio=0.5)
    # Made-up text that needs escaping in JSON.
    recs = recs.withColumn("customer_name", F.when(F.col("customer_name").isNotNull(), F.concat(F.col("customer_name"), F.lit(' "Zoë"\n\t\\ '))))
    lake = new_run_dir(spark, "test_land")
    folder = synth.land_batch(spark, recs, lake, dt.datetime(2025, 12, 1, 8, 30, 5))
    text = spark.read.text(folder).select(
        F.regexp_extract(F.col("_metadata.file_path"), "(raw/sales/.*)$", 1).alias("source_file"),
        F.lit(1).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    assert [r["batch"] for r in list_raw_batches(text).collect()] == ["sales_20251201_083005"]
    back = parse_raw_lines(text).select(*RECORD_FIELDS)
    want = recs.select(
        *[
            F.when(F.col(c) == "FREE", None).otherwise(F.col(c)).cast("double").alias(c)
            if c == "unit_price"
            else F.col(c).cast("string").alias(c)
            if c == "date"
            else F.col(c)
            for c in RECORD_FIELDS
        ]
    )
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
