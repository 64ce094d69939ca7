"""Log analysis: error lines, the error alarm and delivery statistics.

The log store delivers some events twice; copies share an ``event_id`` and
are equal in every column, so every count here is over distinct events.
Error lines are filtered before deduplication so only they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.terms import ERROR_TERMS, has_term, is_error_line

ERROR_LINE_COLUMNS = ["event_id", "log_group", "log_stream", "run_id", "ts", "message"]


def distinct_events(logs: DataFrame) -> DataFrame:
    """One row per event id (copies are identical, so any copy will do)."""
    return logs.dropDuplicates(["event_id"])


def error_lines(logs: DataFrame) -> DataFrame:
    """Distinct events whose message holds at least one error term."""
    return distinct_events(logs.where(is_error_line(F.col("message")))).select(*ERROR_LINE_COLUMNS)


def alarm_windows(errors: DataFrame, period: str = "60 seconds", threshold: int = 1) -> DataFrame:
    """Tumbling windows on ``ts`` whose error-line count reaches ``threshold``."""
    return (
        errors.groupBy(F.window("ts", period).alias("w"))
        .agg(F.count("*").alias("error_count"))
        .where(F.col("error_count") >= threshold)
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col("error_count").cast("bigint"),
        )
    )


def error_counts_by_group_hour(logs: DataFrame) -> DataFrame:
    """Distinct events and error lines per log group and UTC hour."""
    return (
        distinct_events(logs)
        .groupBy("log_group", F.date_trunc("hour", "ts").alias("hour"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(is_error_line(F.col("message"))).alias("n_errors"),
        )
    )


def error_term_breakdown(logs: DataFrame, terms: list[str] = ERROR_TERMS) -> DataFrame:
    """Distinct events containing each term; every term gets a row."""
    events = distinct_events(logs.where(is_error_line(F.col("message"), terms)).select("event_id", "message"))
    counts = events.agg(*[F.count_if(has_term(F.col("message"), t)).alias(f"t{i}") for i, t in enumerate(terms)])
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"t{i}").alias("n_events")) for i, t in enumerate(terms)])
    return counts.select(F.inline(pairs)).select("term", F.col("n_events").cast("bigint"))


def log_delivery_dedup(logs: DataFrame) -> DataFrame:
    """Rows delivered, distinct events and repeats per log group and UTC day."""
    per_event = logs.groupBy("log_group", F.to_date("ts").alias("day"), "event_id").agg(
        F.count("*").alias("copies")
    )
    return per_event.groupBy("log_group", "day").agg(
        F.sum("copies").cast("bigint").alias("n_delivered"),
        F.count("*").alias("n_events"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_duplicates"),
    )


def delay_seconds():
    return (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)


def late_log_events(logs: DataFrame, lateness_seconds: float = 600.0) -> DataFrame:
    """Per log group: events delivered later than the allowed lateness."""
    late = distinct_events(logs.where(delay_seconds() > lateness_seconds))
    return late.groupBy("log_group").agg(
        F.count("*").alias("n_late"),
        F.count_if(is_error_line(F.col("message"))).alias("n_late_errors"),
        F.max(delay_seconds()).alias("max_delay_seconds"),
    )


def error_rate_anomaly(logs: DataFrame, hours_back: int = 24, k: int = 3) -> DataFrame:
    """Hours whose error count exceeds the previous day's mean by ``k`` deviations.

    Hours run from the first to the last hour with any event; hours without
    error lines count 0.  Each hour's count is sent to the ``hours_back``
    hours after it, and every hour sums what it receives (count, sum and sum
    of squares), so the baseline is a plain distributed aggregate with a
    fixed fan-out per hour rather than a window over the whole series.
    """
    hour = F.date_trunc("hour", "ts")
    span = logs.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"), "hi")
    counts = error_lines(logs).groupBy(hour.alias("hour")).agg(F.count("*").alias("n_errors"))
    series = hours.join(counts, "hour", "left").select(
        "hour", "hi", F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors")
    )
    c = F.col("n_errors")
    sent = series.select(
        F.explode(F.sequence(F.lit(1), F.lit(hours_back))).alias("ahead"), "hour", "hi", c.alias("n")
    ).select((F.col("hour") + F.make_interval(hours=F.col("ahead"))).alias("hour"), "hi", "n").where(
        F.col("hour") <= F.col("hi")
    )
    received = sent.groupBy("hour").agg(
        F.count("*").alias("m"),
        F.sum("n").alias("s"),
        F.sum(F.col("n") * F.col("n")).alias("q"),
    )
    out = series.join(received, "hour", "left")
    m, s_, q = F.col("m"), F.col("s"), F.col("q")
    mean = (s_ / m).cast("double")
    # Population variance from the sums; clamp tiny negative rounding to 0.
    sd = F.sqrt(F.greatest(F.lit(0.0), (q / m).cast("double") - mean * mean))
    # n > mean + k*sd decided exactly on the integer counts:
    # m*n - S > 0 and (m*n - S)^2 > k^2 * (m*Q - S^2).
    dev = m * c - s_
    spread = m * q - s_ * s_
    flag = m.isNotNull() & (c >= 1) & (dev > 0) & (dev * dev > F.lit(k * k) * spread)
    return out.select(
        "hour",
        "n_errors",
        mean.alias("baseline_mean"),
        F.when(m.isNotNull(), sd).alias("baseline_sd"),
        F.coalesce(flag, F.lit(False)).alias("is_anomaly"),
    )


def message_patterns(logs: DataFrame) -> DataFrame:
    """How often each kind of message occurs per log group, and when it was first and last seen.

    A pattern is a message's first line with ``#`` for every word that holds a digit.
    Events delivered again count once; they are told apart after their text has been
    reduced to its pattern, so that long messages are not shuffled.
    """
    pattern = F.regexp_replace(F.substring_index("message", "\n", 1), "[^ 0-9]*[0-9][^ ]*", "#")
    events = logs.select("event_id", "log_group", pattern.alias("pattern"), "run_id", "ts").dropDuplicates(["event_id"])
    # Runs are counted from one row for each, as a group's events can be very many.
    runs = events.groupBy("log_group", "pattern", "run_id").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return runs.groupBy("log_group", "pattern").agg(
        F.sum("n").alias("n_events"), F.count("run_id").alias("n_runs"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
