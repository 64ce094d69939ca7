"""Parsing and cleaning rules, one raw line per rule."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from saleslake.operators.clean import clean, dedup_exact, rejected
from saleslake.sources.raw import malformed_lines, parse_raw_lines, parse_with_readability

BATCH_FILE = "raw/sales/sales_20250314_120000.json"

# A made-up sales record that every case starts from.
BASE = {
    "transaction_id": "ok",
    "date": "2025-03-14",
    "store_id": "S1",
    "store_name": "North",
    "city": "Alder",
    "product_id": "P1",
    "product_name": "Lamp",
    "category": "Home",
    "customer_id": "C1",
    "customer_name": "Robin Vale",
    "quantity_sold": 2,
    "unit_price": 9.99,
    "total_amount": 19.98,
    "payment_method": "Cash",
}

# Case name -> changes applied to BASE, one line per change set.
CASES = {
    "ok": [{}],
    "twin": [{}, {}],
    "stale_twin": [{}, {"total_amount": 1.0}],
    "same_id": [{}, {"quantity_sold": 3}],
    "free": [{"unit_price": "FREE"}],
    "quoted_price": [{"unit_price": "9.99"}],
    "zero_price": [{"unit_price": 0}],
    "negative_qty": [{"quantity_sold": -5}],
    "zero_qty": [{"quantity_sold": 0}],
    "float_qty": [{"quantity_sold": 2.0}],
    "null_key": [{"store_id": None}, {"product_id": None}, {"customer_id": None}, {"transaction_id": None}],
    "empty_key": [{"store_id": ""}],
    "null_name": [{"customer_name": None}],
    "bad_date": [{"date": "2025-02-30"}],
    "null_date": [{"date": None}],
    "bad_total": [{"total_amount": "n/a"}],
    "half_up": [{"quantity_sold": 1, "unit_price": 1.005}],
    "nan_price": [{"unit_price": "NaN"}],
    "plus_inf_price": [{"unit_price": "+INF"}],
    "extra_field": [{"coupon": "X"}],
}

EXPECTED_SILVER = {
    "ok": 1, "twin": 1, "stale_twin": 2, "same_id": 2, "free": 0, "quoted_price": 0, "zero_price": 0,
    "negative_qty": 0, "zero_qty": 0, "float_qty": 0, "null_key": 0, "empty_key": 1, "null_name": 1,
    "bad_date": 1, "null_date": 1, "bad_total": 1, "half_up": 1, "nan_price": 1, "plus_inf_price": 0,
    "extra_field": 1,
}


def case_lines() -> list[str]:
    out = []
    for name, changes in CASES.items():
        for change in changes:
            rec = dict(BASE, transaction_id=name)
            rec.update(change)
            if "transaction_id" in change:
                rec["transaction_id"] = change["transaction_id"]
            out.append(json.dumps(rec))
    # A truncated line, a bare null and an array are not objects; a blank line is not a row.
    out += [json.dumps(BASE)[:40], "null", "[1, 2]", ""]
    return out


def lines_frame(spark, lines, source_file=BATCH_FILE):
    rows = [(source_file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_parse_reads_every_non_empty_line(spark):
    lines = case_lines()
    parsed = parse_raw_lines(lines_frame(spark, lines))
    assert parsed.count() == len(lines) - 1
    readable = parse_with_readability(lines_frame(spark, lines))
    assert readable.where(~F.col("readable")).count() == 3


def test_wrong_types_become_null(spark):
    parsed = {r["transaction_id"]: r for r in parse_raw_lines(lines_frame(spark, case_lines())).collect()}
    assert parsed["free"]["unit_price"] is None
    assert parsed["quoted_price"]["unit_price"] is None
    assert parsed["float_qty"]["quantity_sold"] is None
    assert parsed["bad_total"]["total_amount"] is None
    assert math.isnan(parsed["nan_price"]["unit_price"])
    assert parsed["plus_inf_price"]["unit_price"] is None
    assert parsed["free"]["store_name"] == "North"


def test_clean_keeps_the_expected_rows(spark):
    cleaned = clean(dedup_exact(parse_raw_lines(lines_frame(spark, case_lines()))))
    counts = {r["transaction_id"]: r["count"] for r in cleaned.groupBy("transaction_id").count().collect()}
    for name, n in EXPECTED_SILVER.items():
        assert counts.get(name, 0) == n, name
    assert cleaned.count() == sum(EXPECTED_SILVER.values())


def test_recomputed_totals_and_dates(spark):
    rows = clean(dedup_exact(parse_raw_lines(lines_frame(spark, case_lines())))).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["transaction_id"], []).append(r)
    assert by_id["half_up"][0]["total_amount"] == 1.01
    assert all(r["total_amount"] == 19.98 for r in by_id["stale_twin"])
    assert by_id["bad_total"][0]["total_amount"] == 19.98
    assert math.isnan(by_id["nan_price"][0]["total_amount"])
    assert by_id["bad_date"][0]["date"] is None
    assert str(by_id["ok"][0]["date"]) == "2025-03-14"


def test_rejections_carry_the_first_rule_broken(spark):
    deduped = dedup_exact(parse_raw_lines(lines_frame(spark, case_lines())))
    reasons = {(r["transaction_id"], r["reason"]) for r in rejected(deduped).collect()}
    assert ("free", "bad_price") in reasons
    assert ("zero_qty", "bad_quantity") in reasons
    assert ("float_qty", "bad_quantity") in reasons
    assert (None, "null_key") in reasons
    assert rejected(deduped).count() + clean(deduped).count() == deduped.count()


def test_copies_in_different_batches_stay(spark):
    line = json.dumps(BASE)
    a = lines_frame(spark, [line], "raw/sales/sales_20250101_000000.json")
    b = lines_frame(spark, [line], "raw/sales/sales_20250102_000000.json")
    assert dedup_exact(parse_raw_lines(a.unionByName(b))).count() == 2


def test_malformed_lines_are_quarantined_with_location(spark):
    bad = malformed_lines(lines_frame(spark, case_lines())).collect()
    assert sorted(r["line"] for r in bad) == sorted([json.dumps(BASE)[:40], "null", "[1, 2]"])
    assert all(r["source_file"] == BATCH_FILE for r in bad)


def test_only_a_single_json_object_is_a_record(spark):
    from saleslake.functions.json_lines import is_json_object

    # Made-up lines, most of them deliberately broken.
    lines = {'{"a": 1}': True, ' {"a": {"b": []}} ': True, '{"a": 1} text': False, '{"a": 1}{"a": 2}': False}
    lines |= {"{'a': 1}": False, '{"a": 1}, {"a": 2}': False, '{"a": ': False, "null": False, "": False, "[{}]": False}
    df = spark.createDataFrame([(x,) for x in [*lines, None]], "line string")
    found = {r["line"]: r["ok"] for r in df.select("line", is_json_object(F.col("line")).alias("ok")).collect()}
    assert found == lines | {None: False}


def test_numbers_in_text_fields_keep_their_own_text(spark):
    cases = {
        '{"store_id": 1.10}': "1.10",
        '{"store_id":1e3, "note": "store_id"}': "1e3",
        '{"store_id": -0}': "-0",
        '{"store_id": 12345678901234567890123}': "12345678901234567890123",
        '{"store_id": "1.1", "note": "\\"store_id\\": 1.10"}': "1.1",
        '{"store_id": 0.1234567890123456789}': "0.1234567890123456789",
        '{"store_id": true}': "true",
        '{"store_id": "S1"}': "S1",
    }
    lines = [("sales_20251001_120000.json", k, line) for k, line in enumerate(cases)]
    parsed = parse_raw_lines(spark.createDataFrame(lines, "source_file string, line_no long, line string"))
    assert [r["store_id"] for r in parsed.orderBy("line_no").collect()] == list(cases.values())
