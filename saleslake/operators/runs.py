"""Workflow run history: execution outcomes, restarts and stage durations.

Each workflow execution runs the stages crawl, refine, model and publish in
order.  A failed crawl does not stop it; any other non-success ends it after
at most one retry.  All reports are per-execution or per-stage aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.terms import is_error_line

RESUMABLE_STAGES = ["refine", "model", "publish"]


def _latest_run() -> Column:
    # The latest run: greatest started_at, ties going to the greater run_id.
    return F.max(F.struct("started_at", "run_id", "stage", "status", "error_message")).alias("latest")


def execution_status(runs: DataFrame) -> DataFrame:
    """Per execution: outcome, latest run, bounds and run count (internal form)."""
    return runs.groupBy("execution_name").agg(
        _latest_run(),
        F.max((F.col("stage") == "publish") & (F.col("status") == "SUCCEEDED")).alias("published"),
        F.max(F.col("status") == "RUNNING").alias("running"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.count("*").alias("n_runs"),
        *[
            F.max((F.col("stage") == s) & (F.col("status") == "SUCCEEDED")).alias(f"done_{s}")
            for s in RESUMABLE_STAGES
        ],
        *[F.count_if(F.col("stage") == s).alias(f"runs_{s}") for s in RESUMABLE_STAGES],
    ).withColumn(
        "outcome",
        F.when(F.col("published"), F.lit("SUCCEEDED"))
        .when(F.col("running"), F.lit("RUNNING"))
        .otherwise(F.lit("FAILED")),
    )


def run_status_notice(runs: DataFrame) -> DataFrame:
    """The notice the workflow sends for each execution."""
    failed = F.col("outcome") == "FAILED"
    return execution_status(runs).select(
        "execution_name",
        "outcome",
        F.when(failed, F.col("latest.stage")).alias("failed_stage"),
        F.when(failed, F.col("latest.error_message")).alias("error_message"),
        "started_at",
        F.when(F.col("outcome") != "RUNNING", F.col("ended_at")).alias("ended_at"),
        "n_runs",
    )


def restart_plan(runs: DataFrame) -> DataFrame:
    """For each failed execution, the first stage without a successful run."""
    resume = F.lit(None).cast("string")
    for s in reversed(RESUMABLE_STAGES):
        resume = F.when(~F.col(f"done_{s}"), F.lit(s)).otherwise(resume)
    attempts = F.lit(None).cast("bigint")
    for s in RESUMABLE_STAGES:
        attempts = F.when(F.col("resume_stage") == s, F.col(f"runs_{s}")).otherwise(attempts)
    return (
        execution_status(runs)
        .where(F.col("outcome") == "FAILED")
        .withColumn("resume_stage", resume)
        .where(F.col("resume_stage").isNotNull())
        .select(
            "execution_name",
            "resume_stage",
            F.col("latest.status").alias("last_status"),
            attempts.cast("bigint").alias("attempts_used"),
        )
    )


def run_duration_stats(runs: DataFrame) -> DataFrame:
    """Per stage: run counts by status and nearest-rank duration percentiles."""
    ok = F.col("status") == "SUCCEEDED"
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    with_d = runs.withColumn("d", F.when(ok, seconds))
    return with_d.groupBy("stage").agg(
        F.count("*").alias("n_runs"),
        F.count_if(ok).alias("n_succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("n_failed"),
        F.count_if(F.col("status").isin("TIMEOUT", "STOPPED")).alias("n_other"),
        F.count_if(F.col("status") == "RUNNING").alias("n_running"),
        # percentile_disc is the nearest-rank percentile: the smallest value
        # whose cumulative share reaches the fraction.
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").cast("double").alias("p50_seconds"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY d)").cast("double").alias("p95_seconds"),
    )


def failed_runs_with_logs(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Every failed run with its distinct error lines, first error time and line."""
    failed = runs.where(F.col("status") == "FAILED").select(
        "run_id", "execution_name", "stage", "attempt", "error_message"
    )
    errors = (
        logs.where(F.col("run_id").isNotNull() & is_error_line(F.col("message")))
        .dropDuplicates(["event_id"])
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_error_lines"),
            F.min(F.struct("ts", "event_id", "message")).alias("first"),
        )
    )
    first_line = F.regexp_extract(F.col("first.message"), r"^([^\r\n]*)", 1)
    return failed.join(errors, "run_id", "left").select(
        "run_id",
        "execution_name",
        "stage",
        "attempt",
        "error_message",
        F.coalesce("n_error_lines", F.lit(0)).cast("bigint").alias("n_error_lines"),
        F.col("first.ts").alias("first_error_ts"),
        F.when(F.col("first").isNotNull(), first_line).alias("first_error_line"),
    )


def ingest_latency(runs: DataFrame, notices: DataFrame) -> DataFrame:
    """Per execution, the seconds from its object's arrival until each stage was complete.

    An execution is named after the notice that started it.  A stage is complete when one of
    its runs first succeeded; its time is null if none did or the notice is unknown.
    """
    name = F.concat(F.lit("exec-"), F.substring(F.replace("notice_id", F.lit("-"), F.lit("")), 1, 20))
    started_by = notices.groupBy(name.alias("execution_name")).agg(
        F.min(F.struct("arrived_at", "notice_id", "object_path")).alias("notice")
    )
    stages = ["crawl", *RESUMABLE_STAGES]
    succeeded = F.col("status") == "SUCCEEDED"
    done = runs.groupBy("execution_name").agg(
        *(F.min(F.when(succeeded & (F.col("stage") == stage), F.col("ended_at"))).alias(stage) for stage in stages)
    )
    arrived = F.col("notice.arrived_at")
    seconds = lambda stage: (F.unix_micros(F.col(stage)) - F.unix_micros(arrived)) / 1_000_000
    return done.join(started_by, "execution_name", "left").select(
        "execution_name",
        "notice.object_path",
        "notice.arrived_at",
        *(seconds(stage).alias(f"{stage}_seconds") for stage in stages),
    )
