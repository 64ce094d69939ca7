"""Upserts: any order, repeats and one-pass merges give the same table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from saleslake.operators.arrivals import object_state, upsert_object_state
from saleslake.operators.dimensions import merge_customer_days
from saleslake.session import new_run_dir


def rows(df):
    return sorted(map(str, df.collect()))


def test_object_state_is_order_and_repeat_independent(spark, sf001):
    notices = spark.read.parquet(f"{sf001}/object_arrivals.parquet")
    first, second = notices.randomSplit([0.5, 0.5], seed=3)
    one_pass = object_state(notices.dropDuplicates(["notice_id"]))
    a = upsert_object_state(spark, second, new_run_dir(spark, "state_a"))
    a_dir = new_run_dir(spark, "state_b")
    b = upsert_object_state(spark, first, a_dir, previous_dir=a.inputFiles()[0].rsplit("/state/", 1)[0])
    c = upsert_object_state(spark, first, new_run_dir(spark, "state_c"), previous_dir=a_dir)
    assert rows(b) == rows(one_pass) == rows(c)


def test_customer_merges_are_idempotent_and_equal_one_pass(spark):
    d1, d2, d3 = dt.date(2025, 9, 9), dt.date(2025, 9, 30), dt.date(2025, 10, 1)
    days = spark.createDataFrame(
        [(d1, "C1", "Ann"), (d1, "C2", "Bo"), (d2, "C1", None), (d3, "C3", "Cy"), (d3, "C2", "Bob")],
        "day date, customer_id string, customer_name string",
    )
    one_pass = merge_customer_days(spark, days, new_run_dir(spark, "cust_all"))
    previous = None
    for d in [d1, d2, d2, d3]:
        target = new_run_dir(spark, "cust_day")
        stepwise = merge_customer_days(spark, days.where(F.col("day") == d), target, previous_dir=previous)
        previous = target
    assert rows(stepwise) == rows(one_pass)
    got = {r["customer_id"]: r for r in one_pass.collect()}
    assert got["C1"]["customer_name"] is None and got["C1"]["n_days"] == 2
    assert got["C2"]["customer_name"] == "Bob" and got["C2"]["first_day"] == d1


def test_customer_who_arrives_late_on_a_merged_day_is_added(spark):
    d1, d2 = dt.date(2025, 9, 9), dt.date(2025, 9, 30)
    schema = "day date, customer_id string, customer_name string"
    target = new_run_dir(spark, "cust_late")
    merge_customer_days(spark, spark.createDataFrame([(d1, "C1", "Ann"), (d2, "C1", "Anne")], schema), target)
    late = spark.createDataFrame([(d1, "C1", "Ann"), (d1, "C2", "Bo")], schema)
    merged = merge_customer_days(spark, late, new_run_dir(spark, "cust_late"), previous_dir=target)
    got = {r["customer_id"]: (r["customer_name"], r["first_day"], r["last_day"], r["n_days"]) for r in merged.collect()}
    assert got == {"C1": ("Anne", d1, d2, 2), "C2": ("Bo", d1, d1, 1)}
