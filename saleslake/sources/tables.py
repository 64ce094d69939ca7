"""Readers for the lake's input tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw lines ``(source_file, line_no, line)``."""
    return read_table(spark, root, "sales_feed").select("source_file", "line_no", "line")


def object_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Object-created notices for the raw prefix."""
    return read_table(spark, root, "object_arrivals")


def job_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per stage run of a workflow execution."""
    return read_table(spark, root, "job_runs")


def app_logs(spark: SparkSession, root: str) -> DataFrame:
    """Delivered log events of the pipeline's jobs and workflow."""
    return read_table(spark, root, "app_logs")
