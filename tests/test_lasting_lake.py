"""A lake that lasts, on a few sales made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from saleslake.__main__ import main

DAY = dt.datetime(2025, 10, 1, 12)
SCHEMA = "source_file string, written_at timestamp, line_no long, line string"


def sale(n: int, quantity: int = 1, name: str = "Ann") -> str:
    keys = {k: f"{k[0]}{n}" for k in ("transaction_id", "store_id", "product_id", "customer_id")}
    return json.dumps({**keys, "date": "2025-10-01", "customer_name": name, "quantity_sold": quantity, "unit_price": 2.5})


def write(batch: str, after_days: float, *sales: str) -> list[tuple]:
    at = DAY + dt.timedelta(days=after_days)
    return [(f"raw/sales/{batch}", at, n, line) for n, line in enumerate(sales, 1)]


def test_each_stage_alone_from_the_command_line(spark, tmp_path):
    raw = tmp_path / "raw" / "sales"
    raw.mkdir(parents=True)
    silver, gold, warehouse = (str(tmp_path / name) for name in ("silver", "gold", "warehouse"))
    for names in (["Ann"], ["Bo", "Cy"]):
        (raw / "sales_20251001_120000.json").write_text("".join(sale(n, name=name) + "\n" for n, name in enumerate(names)))
        for _ in range(2):
            main(["refine", "--source", str(tmp_path), "--target", silver])
            main(["model", "--source", silver, "--target", gold])
            main(["publish", "--source", gold, "--target", warehouse])
            assert sorted(r.customer_name for r in spark.read.parquet(f"{warehouse}/dim_customer").collect()) == names
            assert spark.table("sales.fact_sales").count() == len(names)
