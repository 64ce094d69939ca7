"""Recovered sales, receipts, spellings and erased customers, on sales made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from saleslake.jobs import history, raw
from saleslake.jobs.lake import build_silver
from saleslake.operators.receipts import reconcile
from saleslake.operators.recovery import recover_sales
from saleslake.plans.erasure import erase_customers
from saleslake.plans.refine import refine_every_batch
from saleslake.plans.spelling import NAME_FIELDS, standard_spellings, standardize
from saleslake.session import new_run_dir
from saleslake.sources.raw import parse_raw_lines
from saleslake.sources.silver import read_silver

BATCHES = ["raw/sales/sales_20251001_120000.json", "raw/sales/sales_20251002_120000.json"]


def line(n=1, **fields):
    keys = {k: f"{k[0]}{n}" for k in ("transaction_id", "store_id", "product_id", "customer_id")}
    return json.dumps({**keys, "quantity_sold": 1, "unit_price": 2.5, **fields}, ensure_ascii=False)


def landed(spark, *batches):
    rows = [(name, n, text) for name, texts in zip(BATCHES, batches) for n, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def notices(spark):
    rows = [(f"n{n}", name, dt.datetime(2025, 10, n + 1, 13)) for n, name in enumerate(BATCHES)]
    return spark.createDataFrame(rows, "notice_id string, object_path string, arrived_at timestamp")


def silver_of(spark, lines):
    path = new_run_dir(spark, "silver") + "/sales"
    refine_every_batch(lines, notices(spark), path)
    return read_silver(spark, path)


def rows(df, columns=None):
    return sorted(map(str, df.select(*(columns or sorted(df.columns))).collect()))


def test_recovered_sales(spark):
    readable = [("3", 1.0), (2.0, 1.0), ("2.0", "7.5"), ("2e1", "1e-1"), (1, "4")]
    unreadable = [(2.5, 1), (" 3", 1), ("3\n", 1), ("", 1), ("0x1", 1), (1, "FREE"), (1, "4 "), (1, "+4"), (3e9, 1), ("-3", 1), (None, "4"), (True, 1), ([3], 1)]
    first = [line(n, quantity_sold=q, unit_price=p) for n, (q, p) in enumerate(readable + unreadable)]
    first += [line(50, quantity_sold="5"), line(50, quantity_sold=5)]  # counted already
    first += [line(51, quantity_sold="5", total_amount=t) for t in (1, 1, 2, "n/a")]  # three totals
    first += [line(52, quantity_sold="5", customer_id=None), line(53, unit_price="NaN"), line(54, quantity_sold="5")[:-1], ""]
    got = recover_sales(landed(spark, first, [line(50, quantity_sold="5")])).collect()
    found = sorted((r.batch[-8:-7], r.transaction_id, r.quantity_sold, r.unit_price, r.total_amount) for r in got)
    assert found == sorted(
        [("1", "t0", 3, 1.0, 3.0), ("1", "t1", 2, 1.0, 2.0), ("1", "t2", 2, 7.5, 15.0), ("1", "t3", 20, 0.1, 2.0), ("1", "t4", 1, 4.0, 4.0)]
        + [("1", "t51", 5, 2.5, 12.5)] * 3 + [("2", "t50", 5, 2.5, 12.5)]
    )


def test_receipts_against_the_lake(spark):
    first = [line(1, date="2025-09-30"), line(1, date="2025-09-30"), line(2, quantity_sold=0), line(3, date="2025-02-30"), line(4), line(4, unit_price=0), line(5, store_id=None)]
    first += [line(7, quantity_sold=0)]
    sold = [("t1", "s1", 30), ("t1", "s1", 30), ("t2", "s2", 1), ("t3", "s3", 2), ("t4", "s4", 1), ("t9", "s1", 30)]
    receipts = [(t, s, dt.datetime(2025, 9, 30, 9) + dt.timedelta(days=d % 30)) for t, s, d in sold]
    got = reconcile(parse_raw_lines(landed(spark, first)), spark.createDataFrame(receipts, "transaction_id string, store_id string, sold_at timestamp"))
    day = lambda n: dt.date(2025, 9, 30) + dt.timedelta(days=n)
    assert {tuple(r) for r in got.collect()} == {
        ("s1", day(0), 1, 0, 1, 0), ("s2", day(1), 0, 1, 0, 0), ("s3", day(1), 0, 0, 0, 1), ("s3", day(2), 0, 0, 1, 0), ("s4", day(1), 1, 0, 0, 0)
    }


def test_one_spelling_per_name(spark):
    cities = [" Málaga", "málaga", "MÁLAGA", "Málaga ", "Malaga", None, "", " ", "b", "B"]
    silver = silver_of(spark, landed(spark, [line(n, city=c, category=c and c.upper()) for n, c in enumerate(cities)]))
    spellings = standard_spellings(silver)
    path = new_run_dir(spark, "spellings")
    standardize(silver, spellings, path)
    new = read_silver(spark, path)
    assert {r.transaction_id: r.city for r in new.collect()} == dict(
        zip((f"t{n}" for n in range(10)), ["Málaga"] * 4 + ["Malaga", None, "", "", "b", "b"])
    )
    others = [c for c in silver.columns if c not in NAME_FIELDS]
    assert rows(new, others) == rows(silver, others)
    assert standard_spellings(new).where("spelling <> standard").count() == 0


def test_erased_customers(spark):
    first = [line(1, city="A"), line(2, city="B"), line(3), line(1)[:-1], '"c1" and "c2"', "c1", "", line(9, note="c1"), line(4, customer_id=None)]
    lines = landed(spark, first, [line(1), '{"customer_id": "\\u00631"}'])
    old = landed(spark, [line(2), line(2), line(3)]).selectExpr("*", "'e' AS etag")
    silver, target = silver_of(spark, lines), new_run_dir(spark, "erased")
    got = erase_customers(["c1", "c2", "c8", "c1"], {"raw": lines, "old": old}, silver, target)
    assert got.columns == ["customer_id", "raw_lines", "old_lines", "silver_rows"]
    assert {tuple(r) for r in got.collect()} == {("c1", 5, 0, 2), ("c2", 2, 2, 1), ("c8", 0, 0, 0)}
    left = spark.read.parquet(f"{target}/raw")
    assert {r.line for r in left.collect()} == {line(3), "c1", "", line(9, note="c1"), line(4, customer_id=None)}
    assert rows(spark.read.parquet(f"{target}/old")) == rows(old.where("line_no = 3"))
    assert rows(read_silver(spark, f"{target}/silver")) == rows(silver_of(spark, left))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_repairs_over_the_given_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    recovered = raw.recover_rejected_sales(spark, root)
    assert recovered.columns == raw.clean_rows(spark, root).columns
    assert recovered.intersect(raw.clean_rows(spark, root)).isEmpty()
    erased = history.erase_customers(spark, root).agg({"silver_rows": "sum"}).first()[0]
    listed = read_silver(spark, build_silver(spark, root)).where("customer_id RLIKE '^C10[01][0-9]$'")
    assert erased == listed.count()
