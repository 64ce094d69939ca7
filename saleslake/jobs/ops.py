"""Operations jobs: logs, workflow runs and object-created notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import arrivals, logs, runs
from saleslake.plans.refine import batch_files
from saleslake.session import new_run_dir, use_utc
from saleslake.sources.raw import list_raw_batches, require_rows
from saleslake.sources.tables import app_logs, job_runs, object_arrivals, sales_lines


def _logs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return app_logs(spark, root)


def _runs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return job_runs(spark, root)


def error_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return logs.error_lines(_logs(spark, root))


def error_alarm_windows(spark: SparkSession, root: str) -> DataFrame:
    """Sixty-second windows in which at least one error line was logged."""
    return logs.alarm_windows(logs.error_lines(_logs(spark, root)), "60 seconds", 1)


def error_counts_by_group_hour(spark: SparkSession, root: str) -> DataFrame:
    return logs.error_counts_by_group_hour(_logs(spark, root))


def error_term_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return logs.error_term_breakdown(_logs(spark, root))


def log_delivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_delivery_dedup(_logs(spark, root))


def late_log_events(spark: SparkSession, root: str) -> DataFrame:
    return logs.late_log_events(_logs(spark, root), 600.0)


def error_rate_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return logs.error_rate_anomaly(_logs(spark, root))


def run_status_notice(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_status_notice(_runs(spark, root))


def run_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_duration_stats(_runs(spark, root))


def failed_runs_with_logs(spark: SparkSession, root: str) -> DataFrame:
    return runs.failed_runs_with_logs(_runs(spark, root), app_logs(spark, root))


def restart_plan(spark: SparkSession, root: str) -> DataFrame:
    return runs.restart_plan(_runs(spark, root))


def latest_object_state(spark: SparkSession, root: str) -> DataFrame:
    """Object state after upserting every notice into a fresh state table."""
    use_utc(spark)
    target = new_run_dir(spark, "object_state")
    return arrivals.upsert_object_state(spark, object_arrivals(spark, root), target)


def reupload_audit(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return arrivals.reupload_audit(object_arrivals(spark, root))


def _lag(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    lines = sales_lines(spark, root)
    batches = require_rows(list_raw_batches(lines), "raw sales batch")
    return arrivals.batch_arrival_lag(batch_files(lines), batches, object_arrivals(spark, root))


def batch_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    return _lag(spark, root)


def skipped_batches(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.skipped_batches(_lag(spark, root), job_runs(spark, root))


def ingest_latency_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """How long after its object arrived each stage of a workflow execution was complete."""
    return runs.ingest_latency(_runs(spark, root), object_arrivals(spark, root))
