"""Every query with reference SQL gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from saleslake.jobs import history, lake, ops, raw, reports, steps
from saleslake.jobs.reference_sql import REFERENCE_SQL
from tests.compare import assert_same

MODULES = [raw, lake, reports, ops, steps, history]
NEW = ["error_rate_anomaly", "skipped_batches", "dimension_upsert", "stage_row_counts", "star_integrity_check", "publish_warehouse", "publish_fact_append", "refine_latest_batch", "run_all_stages", "raw_schema_drift"]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(job(name)(spark, sf001), sf001, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    """The small tables with nulls, repeated rows and repeated keys."""
    assert_same(job(name)(spark, odd), odd, REFERENCE_SQL[name])
