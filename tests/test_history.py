"""History, second layouts and comparisons, on a few sales made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from itertools import combinations

import pytest

from saleslake.jobs import history as jobs
from saleslake.jobs.raw import clean_rows
from saleslake.operators.baskets import product_affinity
from saleslake.operators.logs import message_patterns
from saleslake.operators.receipts import store_weekday_profile
from saleslake.operators.uploads import replaced_upload_impact
from saleslake.plans.by_month import read_months, rewrite_by_month
from saleslake.plans.history import add_days, customer_versions, history_star, monthly_report
from saleslake.session import new_run_dir
from saleslake.sources.silver import silver_schema

D = [dt.date(2025, 10, n) for n in range(1, 8)]


def silver(spark, sales):
    """Silver rows from ``(ingestion day, batch, customer, name, sale date, quantity)``."""
    rows = []
    for day, batch, customer, name, date, quantity in sales:
        at = dt.datetime.combine(day, dt.time(12))
        values = dict(
            transaction_id=f"t{quantity}", date=date, store_id="S1", store_name="One", city=f"Town {day.day}", product_id="P1",
            product_name=None, category="Tea", customer_id=customer, customer_name=name, quantity_sold=quantity, unit_price=2.0,
            total_amount=2.0 * quantity, payment_method=None, ingested_at=at, sales_year=day.year, sales_month=day.month,
            sales_day=day.day, batch=batch,
        )
        rows.append(tuple(values[f.name] for f in silver_schema().fields))
    return spark.createDataFrame(rows, silver_schema())


SALES = [
    (D[0], "a", "C1", "Ann", D[0], 1), (D[1], "b", "C1", "Ann", None, 2), (D[3], "c", "C1", None, D[1], 3),
    (D[4], "d", "C1", None, D[1], 4), (D[5], "e", "C1", "Ann", D[1], 5), (D[1], "b", "", "ann", D[0], 6), (D[5], "e", "", "Ann", D[0], 6),
]


def test_history_in_any_order(spark):
    rows, targets = silver(spark, SALES), []
    for steps in ([rows], [rows.where(f"sales_day = {n}") for n in (6, 1, 5, 2, 4, 2)]):
        targets.append(new_run_dir(spark, "history"))
        for step in steps:
            add_days(step, targets[-1])
    for target in targets:
        assert {tuple(r) for r in customer_versions(spark, target).collect()} == {
            ("C1", 1, "Ann", D[0], D[3]), ("C1", 2, None, D[3], D[5]), ("C1", 3, "Ann", D[5], None),
            ("", 1, "ann", D[1], D[5]), ("", 2, "Ann", D[5], None),
        }
        star = history_star(spark, target)
        assert {tuple(r) for r in star["dim_store"].collect()} == {("S1", "One", "Town 6")}
        report = {(r.month, r.city, r.category): (r.n_sales, r.units, float(r.revenue)) for r in monthly_report(star).collect()}
        assert report == {(D[0], "Town 6", "Tea"): (6, 25, 50.0), (None, "Town 6", "Tea"): (1, 2, 4.0)}
    # Another batch reaches an old day.
    add_days(silver(spark, [*SALES, (D[3], "f", "C1", "Bo", D[6], 9)]).where("sales_day = 4"), targets[0])
    names = [(r.version, r.customer_name) for r in customer_versions(spark, targets[0]).where("customer_id = 'C1'").orderBy("version").collect()]
    assert names == [(1, "Ann"), (2, "Bo"), (3, None), (4, "Ann")]


def test_layout_by_month(spark):
    target, november = new_run_dir(spark, "months"), dt.date(2025, 11, 3)
    sales = [*SALES, (D[6], "g", "C2", "Cy", november, 7)]
    rows = lambda df: sorted(map(str, df.select(*silver_schema().names).collect()))
    assert rewrite_by_month(silver(spark, sales), target) == 3
    assert rewrite_by_month(silver(spark, sales), target) == 0
    assert rows(read_months(spark, target)) == rows(silver(spark, sales))
    one = read_months(spark, target, [november.replace(day=1)])
    assert one.count() == 1 and all("2025-11-01" in name for name in one.inputFiles())
    # A batch of November is replaced by one of December; October is not written again.
    sales[-1] = (D[6], "g", "C2", "Cy", dt.date(2025, 12, 3), 7)
    assert rewrite_by_month(silver(spark, sales), target) == 1
    assert rows(read_months(spark, target)) == rows(silver(spark, sales))


def test_affinity_against_all_pairs(spark):
    bought = {f"C{k}": {f"P{n}" for n in range(1, 30) if k % n == 0 or k == 7} | ({""} if k % 2 else set()) for k in range(60)}
    table = spark.createDataFrame([(c, p) for c, products in bought.items() for p in products], "customer_id string, product_id string")
    single = Counter(p for products in bought.values() for p in products)
    both = Counter(pair for products in bought.values() for pair in combinations(sorted(products), 2))
    want = {(a, b, n, single[a], single[b], round(n * 60 / (single[a] * single[b]), 9)) for (a, b), n in both.items() if n * 12 >= 60}
    got = product_affinity(table, one_in=12).collect()
    assert {(*r[:5], round(r[5], 9)) for r in got} == want and len(got) == len(want) > 20


def test_weekday_profile(spark):
    at = lambda hour: dt.datetime(2025, 10, 1, hour, 5)  # a Wednesday
    sales = [("t1", "S1", D[0], 6.0), ("t1", "S1", D[0], 2.0), ("t2", "S1", D[1], 8.0), ("t3", "S1", None, float("nan")), ("t1", "", D[0], 0.0)]
    receipts = [("t1", "S1", at(15)), ("t1", "S1", at(9)), ("t1", "S1", at(9)), ("t2", "S1", at(9)), ("t3", "S1", at(9)), ("t9", "S9", at(9))]
    got = store_weekday_profile(
        spark.createDataFrame(sales, "transaction_id string, store_id string, date date, total_amount double"),
        spark.createDataFrame(receipts, "transaction_id string, store_id string, sold_at timestamp"),
    )
    assert {(*r[:4], float(r[4]), r[5]) for r in got.collect()} == {
        ("S1", 3, 9, 2, 8.0, 0.5), ("S1", 4, None, 1, 8.0, 0.5), ("S1", None, None, 1, 0.0, 0.0), ("", 3, None, 1, 0.0, None)
    }


def test_changes_of_a_replaced_upload(spark):
    def line(n, quantity=1):
        keys = {k: f"{k}{n}" for k in ("transaction_id", "store_id", "product_id", "customer_id")}
        return json.dumps({**keys, "quantity_sold": quantity, "unit_price": "NaN"})

    name = "raw/sales/sales_20251001_120000.json"
    writes = {1: [line(1), line(2), line(3), line(3), line(4)[:9]], 2: [line(8)]}
    replaced = [(name, dt.datetime(2025, 10, day), n, text) for day, lines in writes.items() for n, text in enumerate(lines)]
    final = [(name, n, text) for n, text in enumerate([line(3), line(2, 5), line(1), line(4), line(6, 0)])] + [("other.json", 1, line(7))]
    got = replaced_upload_impact(
        spark.createDataFrame(replaced, "source_file string, written_at timestamp, line_no long, line string"),
        spark.createDataFrame(final, "source_file string, line_no long, line string"),
    )
    changes = {(r.change, r.n_rows, r.transaction_id[-1], r.quantity_sold) for r in got.collect()}
    assert changes == {("removed", 1, "2", 1), ("added", 1, "2", 5), ("added", 1, "4", 1)}


def test_message_patterns(spark):
    at = lambda n: dt.datetime(2025, 10, 1, 0, 0, n)
    events = [("e1", "g", "took 12 ms on w-03\nline 2", 5, at(3)), ("e2", "g", "took 7 ms on w-4x", 5, at(1)), ("e3", "g", "took  7 ms", None, at(2)), ("e4", "h", "", 6, at(2))]
    table = spark.createDataFrame(events + events[:2], "event_id string, log_group string, message string, run_id long, ts timestamp")
    assert {tuple(r) for r in message_patterns(table).collect()} == {
        ("g", "took # ms on #", 2, 1, at(1), at(3)), ("g", "took  # ms", 1, 0, at(2), at(2)), ("h", "", 1, 1, at(2), at(2))
    }


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_sums_over_the_given_tables(spark, request, folder):
    """What must add up whatever the tables hold."""
    root = request.getfixturevalue(folder)
    n_clean = clean_rows(spark, root).count()
    total = lambda job, column: job(spark, root).groupBy().sum(column).first()[0]
    assert total(jobs.publish_full_history, "n_sales") == total(jobs.silver_by_sale_month, "n_rows") == n_clean
    assert total(jobs.store_weekday_profile, "n_sales") == n_clean
    events = spark.read.parquet(f"{root}/app_logs.parquet").select("event_id").distinct().count()
    assert total(jobs.log_message_patterns, "n_events") == events
    last = {r.customer_id: r.customer_name for r in jobs.dim_customer_history(spark, root).where("valid_to IS NULL").collect()}
    assert last == {r.customer_id: r.customer_name for r in jobs.history_star(spark, jobs._history(spark, root))["dim_customer"].collect()}
    assert jobs.duplicate_upload_impact(spark, root).where("n_rows <= 0").count() == 0
    assert jobs.product_affinity(spark, root).where("product_a >= product_b").count() == 0
