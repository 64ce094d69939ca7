"""Streams: restarts and replays add nothing, and the stream equals the batch job."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from saleslake.plans.refine import refine_every_batch
from saleslake.session import new_run_dir
from saleslake.sources.silver import read_silver
from saleslake.streaming import ingest
from saleslake.streaming.keyed import current_rows, write_updates

# A made-up record; lines vary its id and price.
RECORD = {
    "transaction_id": "t", "date": "2025-03-14", "store_id": "S1", "store_name": "North", "city": "Alder",
    "product_id": "P1", "product_name": "Lamp", "category": "Home", "customer_id": "C1",
    "customer_name": "Robin", "quantity_sold": 2, "unit_price": 9.99, "total_amount": 19.98,
    "payment_method": "Cash",
}


def line(i, **change):
    return json.dumps(dict(RECORD, transaction_id=f"t{i}", **change))


FILES = {
    "raw/sales/sales_20250301_100000.json": [line(1), line(1), line(2, unit_price="FREE"), "null"],
    "raw/sales/sales_20250302_100000/part-00000.json": [line(3), line(4)],
    "raw/sales/sales_20250302_100000/part-00001.json": [line(3), line(5, date="2025-02-30")],
    "raw/sales/notes.txt": ["not a batch"],
    "raw/sales/sales_20250303_100000.json": [line(6), "", line(7, quantity_sold=0)],
}
ARRIVALS = {
    "raw/sales/sales_20250301_100000.json": dt.datetime(2025, 3, 1, 10, 5),
    "raw/sales/sales_20250302_100000/part-00000.json": dt.datetime(2025, 3, 2, 23, 59, 59),
    "raw/sales/sales_20250302_100000/part-00001.json": dt.datetime(2025, 3, 3, 0, 0, 1),
    "raw/sales/notes.txt": dt.datetime(2025, 3, 3, 0, 1),
    "raw/sales/sales_20250303_100000.json": dt.datetime(2025, 3, 3, 10, 2),
}


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def land(root: str, name: str) -> None:
    target = os.path.join(local(root), name)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8") as fh:
        fh.write("\n".join(FILES[name]) + "\n")


def notices(spark):
    rows = [(f"n{i}", p, 1, t, "e") for i, (p, t) in enumerate(ARRIVALS.items())]
    return spark.createDataFrame(rows, "notice_id string, object_path string, size_bytes bigint, arrived_at timestamp, etag string")


def lines_table(spark):
    rows = [(p, i + 1, t) for p, ls in FILES.items() for i, t in enumerate(ls)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_ingest_equals_batch_across_restarts_and_replays(spark):
    run = new_run_dir(spark, "test_stream")
    raw, silver, daily, ckpt = f"{run}/lake", f"{run}/silver", f"{run}/daily", f"{run}/ckpt"

    def run_once():
        ingest.start_batch_ingest(spark, raw, silver, ckpt, lambda: notices(spark), daily_root=daily).awaitTermination()

    # The directory batch's parts land in different micro-batches.
    for name in ARRIVALS:
        land(raw, name)
        run_once()
    run_once()
    streamed = ingest.read_stream_silver(spark, silver)

    batch_path = f"{run}/batch_silver"
    refine_every_batch(lines_table(spark), notices(spark), batch_path)
    cols = streamed.columns
    before = rows_of(streamed)
    assert before == rows_of(read_silver(spark, batch_path).select(*cols))
    assert streamed.where(F.col("batch") == "sales_20250302_100000").count() == 3
    dated = streamed.where(F.col("date").isNotNull()).count()

    # Replaying the handler on everything again rewrites the same rows.
    handler = ingest._handler(spark, raw, silver, lambda: notices(spark), "raw/sales", daily)
    handler(lines_table(spark).select("source_file", "line"), 99)
    assert rows_of(ingest.read_stream_silver(spark, silver)) == before
    totals = ingest.daily_store_revenue(spark, daily).collect()
    assert sum(r["n_sales"] for r in totals) == dated


def test_a_late_part_moves_its_batch_to_another_day(spark):
    run = new_run_dir(spark, "test_moved")
    raw, silver, daily = f"{run}/lake", f"{run}/silver", f"{run}/daily"
    for name, n_rows in (("part-00000", 2), ("part-00001", 3)):
        land(raw, f"raw/sales/sales_20250302_100000/{name}.json")
        so_far = notices(spark).where(F.col("object_path") <= f"raw/sales/sales_20250302_100000/{name}.json")
        touched = lines_table(spark).where(F.col("source_file").endswith(f"{name}.json"))
        ingest._handler(spark, raw, silver, lambda: so_far, "raw/sales", daily)(touched, 0)
        assert ingest.read_stream_silver(spark, silver).count() == n_rows
    assert {r.sales_day for r in ingest.read_stream_silver(spark, silver).collect()} == {3}
    assert sum(r["n_sales"] for r in ingest.daily_store_revenue(spark, daily).collect()) == 2


def test_more_batches_take_no_more_jobs(spark):
    run = new_run_dir(spark, "test_jobs")
    sc, jobs = spark.sparkContext, []
    for first, n in ((10, 2), (20, 9)):
        raw, names = f"{run}/lake", [f"raw/sales/sales_202503{first + i}_100000.json" for i in range(n)]
        for name in names:
            os.makedirs(os.path.dirname(os.path.join(local(raw), name)), exist_ok=True)
            with open(os.path.join(local(raw), name), "w", encoding="utf-8") as fh:
                fh.write(line(1) + "\n")
        arrived = spark.createDataFrame([(name, dt.datetime(2025, 3, 31)) for name in names], "object_path string, arrived_at timestamp")
        sc.setJobGroup(f"{run}-{n}", "ingest")
        touched = spark.createDataFrame([(name, "") for name in names], "source_file string, line string")
        ingest._handler(spark, raw, f"{run}/silver", lambda: arrived, "raw/sales", f"{run}/daily")(touched, 0)
        jobs.append(len(sc.statusTracker().getJobIdsForGroup(f"{run}-{n}")))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert ingest.read_stream_silver(spark, f"{run}/silver").count() == 11
    assert 0 < jobs[1] <= jobs[0]


def test_keyed_updates_replace_on_replay(spark):
    run = new_run_dir(spark, "test_keyed")
    schema = "k string, v bigint"
    write_updates(spark.createDataFrame([("a", 1), ("b", 1)], schema), run, 0)
    write_updates(spark.createDataFrame([("a", 2)], schema), run, 1)
    write_updates(spark.createDataFrame([("a", 2)], schema), run, 1)
    got = {r["k"]: r["v"] for r in current_rows(spark, run, ["k"]).collect()}
    assert got == {"a": 2, "b": 1}


def test_landed_files_are_numbered_across_splits(spark):
    from saleslake.sources.raw import read_landed_files

    run = new_run_dir(spark, "test_landed")
    # Made-up lines; the long file spans many splits at a 1 KB split size.
    files = {
        "raw/sales/sales_20250301_100000.json": [f'{{"n": {i}, "pad": "{"x" * 40}"}}' for i in range(300)],
        "raw/sales/notes.txt": ["one", "", "three"],
    }
    for name, content in files.items():
        target = os.path.join(local(run), name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write("\n".join(content) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = sorted((r["source_file"], r["line_no"], r["line"]) for r in read_landed_files(spark, run).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = sorted((name, i + 1, text) for name, content in files.items() for i, text in enumerate(content))
    assert got == want
