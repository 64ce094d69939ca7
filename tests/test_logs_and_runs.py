"""Error-line matching, alarm windows and workflow outcome rules."""

from __future__ import annotations

import datetime as dt

from saleslake.operators.logs import alarm_windows, error_lines, error_term_breakdown
from saleslake.operators.runs import restart_plan, run_duration_stats, run_status_notice

LOG_SCHEMA = "event_id string, log_group string, log_stream string, run_id bigint, ts timestamp, received_at timestamp, message string"


def logs(spark, rows):
    full = [(e, "/etl/jobs/refine", "s", 1, ts, ts, m) for e, ts, m in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def test_matching_is_case_sensitive_and_counts_a_line_once(spark):
    df = logs(
        spark,
        [
            ("a", T0, "ERROR and Exception in one line"),
            ("b", T0, "0 errors found"),
            ("c", T0, "FAILED upper case"),
            ("d", T0, "No Exceptions here"),
            ("d", T0, "No Exceptions here"),
            ("e", T0, "RuntimeError: boom"),
        ],
    )
    assert sorted(r["event_id"] for r in error_lines(df).collect()) == ["a", "d", "e"]
    terms = {r["term"]: r["n_events"] for r in error_term_breakdown(df).collect()}
    assert terms == {"ERROR": 1, "Error": 1, "Exception": 2, "Failed": 0, "RuntimeError": 1}


def test_window_edges(spark):
    df = logs(
        spark,
        [
            ("a", T0 + dt.timedelta(seconds=59, microseconds=999999), "ERROR one"),
            ("b", T0 + dt.timedelta(seconds=60), "ERROR two"),
            ("b", T0 + dt.timedelta(seconds=60), "ERROR two"),
        ],
    )
    got = sorted((r["window_start"], r["error_count"]) for r in alarm_windows(error_lines(df)).collect())
    assert got == [(T0, 1), (T0 + dt.timedelta(minutes=1), 1)]


RUN_SCHEMA = "run_id bigint, execution_name string, stage string, attempt int, started_at timestamp, ended_at timestamp, status string, error_message string, source_path string"


def runs(spark, rows):
    out = []
    for i, (ex, stage, attempt, minute, status, err) in enumerate(rows):
        start = T0 + dt.timedelta(minutes=minute)
        end = None if status == "RUNNING" else start + dt.timedelta(seconds=30 * (i + 1))
        out.append((i + 1, ex, stage, attempt, start, end, status, err, "raw/sales/"))
    return spark.createDataFrame(out, RUN_SCHEMA)


def sample_runs(spark):
    return runs(
        spark,
        [
            ("ok", "crawl", 1, 0, "FAILED", "crawler busy"),
            ("ok", "refine", 1, 1, "SUCCEEDED", None),
            ("ok", "model", 1, 2, "SUCCEEDED", None),
            ("ok", "publish", 1, 3, "SUCCEEDED", None),
            ("bad", "crawl", 1, 0, "SUCCEEDED", None),
            ("bad", "refine", 1, 1, "SUCCEEDED", None),
            ("bad", "model", 1, 2, "FAILED", "boom"),
            ("bad", "model", 2, 3, "TIMEOUT", "too slow"),
            ("live", "crawl", 1, 0, "SUCCEEDED", None),
            ("live", "refine", 1, 1, "RUNNING", None),
        ],
    )


def test_outcomes(spark):
    got = {r["execution_name"]: r for r in run_status_notice(sample_runs(spark)).collect()}
    assert got["ok"]["outcome"] == "SUCCEEDED" and got["ok"]["failed_stage"] is None
    assert got["bad"]["outcome"] == "FAILED" and got["bad"]["failed_stage"] == "model"
    assert got["bad"]["error_message"] == "too slow" and got["bad"]["n_runs"] == 4
    assert got["live"]["outcome"] == "RUNNING" and got["live"]["ended_at"] is None


def test_restart_plan(spark):
    plan = {r["execution_name"]: r for r in restart_plan(sample_runs(spark)).collect()}
    assert set(plan) == {"bad"}
    assert plan["bad"]["resume_stage"] == "model" and plan["bad"]["attempts_used"] == 2
    assert plan["bad"]["last_status"] == "TIMEOUT"


def test_nearest_rank_percentiles(spark):
    rows = [("e%d" % i, "refine", 1, i, "SUCCEEDED", None) for i in range(4)]
    stats = run_duration_stats(runs(spark, rows)).first()
    # Durations are 30, 60, 90 and 120 seconds.
    assert stats["p50_seconds"] == 60.0 and stats["p95_seconds"] == 120.0
