"""Raw schema inference against a brute-force reading of the same lines."""

from __future__ import annotations

import json

import pytest

from saleslake.jobs.raw import coupon_channel_usage
from saleslake.plans.catalog import catalog_raw_files, infer_schema, register_raw_table
from saleslake.session import new_run_dir

# Made-up lines covering every kind of value and a few non-objects.
LINES = [
    '{"a": 1, "b": "x", "c": 2.5, "d": true, "e": null, "f": {"g": 1}, "h": [1]}',
    '{"a": 2, "b": 3, "c": 4, "d": false, "e": null, "i": 1e5, "A": "upper", "l": 1}',
    '{"a": -7, "j": 2.0, "k": "NaN", "l": true, "l2": 1}',
    "null",
    "[1, 2]",
    '{"truncated": 1',
    '"text"',
]


def kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "frac"
    if isinstance(v, str):
        return "text"
    return "nested"


def brute_force(lines):
    kinds: dict[str, set] = {}
    for line in lines:
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            kinds.setdefault(k, set())
            if kind(v) is not None:
                kinds[k].add(kind(v))
    out = {}
    for k, ks in kinds.items():
        if not ks:
            out[k] = "string"
        elif ks == {"int"}:
            out[k] = "bigint"
        elif ks <= {"int", "frac"}:
            out[k] = "double"
        elif ks == {"bool"}:
            out[k] = "boolean"
        else:
            out[k] = "string"
    return out


def test_inferred_types_match_the_rules(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    got = {r["column_name"]: r["data_type"] for r in infer_schema(spark, df).collect()}
    assert got == brute_force(LINES)
    assert got["a"] == "bigint" and got["c"] == "double" and got["b"] == "string" and got["d"] == "boolean"
    assert got["e"] == "string" and got["f"] == "string" and got["j"] == "double" and got["l"] == "string"


def test_catalog_table_is_registered(spark):
    rows = [("a", "bigint"), ("b", "string")]
    register_raw_table(spark, rows, new_run_dir(spark, "raw_prefix"), table="raw_sales_test")
    cols = {f.name: f.dataType.simpleString() for f in spark.table("raw_sales_test").schema.fields}
    assert cols == {"a": "bigint", "b": "string"}
    with pytest.raises(ValueError, match="differ only in case: A, a"):
        register_raw_table(spark, [*rows, ("A", "string")], new_run_dir(spark, "raw_prefix"), table="raw_sales_test")
    register_raw_table(spark, [("a", "bigint")], new_run_dir(spark, "raw_prefix"), table="raw_sales_test")
    assert [f.name for f in spark.table("raw_sales_test").schema.fields] == ["a"]


def test_the_table_follows_its_files(spark, tmp_path):
    """New files and fields appear after a refresh, and only JSON objects are rows."""
    (tmp_path / "day").mkdir()
    (tmp_path / "a.json").write_text("\n".join([*LINES, '{"a": 5} trailing', LINES[0].replace(', "b": "x"', "")]))
    (tmp_path / "note.txt").write_text('{"z": 1}')
    fields = {r["column_name"] for r in catalog_raw_files(spark, str(tmp_path), "raw_made_up").collect()}
    assert "A" in fields and "z" not in fields and not spark.catalog.tableExists("raw_made_up")  # "a" and "A" clash
    (tmp_path / "a.json").write_text('{"a": 1, "it\'s": "x"}\nnull\n{"a": 2.5}\n{"a": 2.5}\n{"a"')
    catalog_raw_files(spark, str(tmp_path), "raw_made_up")
    rows = lambda: sorted(map(str, spark.table("raw_made_up").collect()))
    assert len(rows()) == 3 and spark.table("raw_made_up").columns == ["a", "it's"]
    assert spark.table("raw_made_up").count() == 3
    (tmp_path / "day" / "b.json").write_text('{"a": 3, "new": true}\n')
    catalog_raw_files(spark, str(tmp_path), "raw_made_up")
    assert len(rows()) == 4 and spark.table("raw_made_up").where("new").count() == 1


def test_coupons_and_channels(spark, sf001):
    plain = {}
    for row in spark.read.parquet(f"{sf001}/sales_feed.parquet").collect():
        try:
            record = json.loads(row["line"])
        except ValueError:
            continue
        if isinstance(record, dict) and row["source_file"].endswith(".json"):
            n, customers = plain.setdefault((record.get("coupon"), record.get("channel")), [0, set()])
            plain[record.get("coupon"), record.get("channel")][0] += 1
            customers.add(record.get("customer_id"))
    got = {(r.coupon, r.channel): (r.n_records, r.n_customers) for r in coupon_channel_usage(spark, sf001).collect()}
    assert got == {k: (n, len(ids - {None})) for k, (n, ids) in plain.items()} and len(got) > 1
