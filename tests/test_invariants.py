"""Invariants: partitioning does not change results, no Python in plans, clear errors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saleslake.jobs import lake, ops, raw, reports
from saleslake.operators.clean import clean, dedup_exact
from saleslake.session import new_run_dir
from saleslake.sources.raw import parse_raw_lines
from saleslake.sources.silver import latest_day
from saleslake.sources.tables import sales_lines


def rows(df):
    return sorted(map(str, df.collect()))


def test_cleaning_does_not_depend_on_partitioning(spark, sf001):
    lines = sales_lines(spark, sf001)
    a = clean(dedup_exact(parse_raw_lines(lines.repartition(3))))
    b = clean(dedup_exact(parse_raw_lines(lines.repartition(13, "line_no"))))
    assert rows(a) == rows(b)


@pytest.mark.parametrize(
    "job",
    [raw.clean_sales_rows, raw.batch_quality_report, reports.daily_sales_summary, reports.top_products_by_category,
     ops.error_alarm_windows, ops.run_status_notice, lake.star_report],
)
def test_plans_hold_no_python(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_empty_silver_is_an_error(spark):
    empty = new_run_dir(spark, "empty_silver")
    spark.createDataFrame([], "sales_year int, sales_month int, sales_day int, x string").write.parquet(empty)
    with pytest.raises(ValueError):
        latest_day(spark, empty)


def test_latest_batch_scan_is_pushed_down(spark, sf001):
    lines = sales_lines(spark, sf001).where(F.col("source_file") == "raw/sales/x.json")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "source_file" in plan
