"""Schema inference over raw JSON lines and the ``raw_sales`` catalog table.

Every JSON-object line is parsed to a VARIANT and exploded into its
top-level fields; each field value's kind (integer, fractional number,
boolean, text, nested) is aggregated per field name across the whole feed.
The aggregate state per field is a set of at most five kinds, so the job
scales with the number of lines, not with anything held on the driver.

Type rules: only integers give ``bigint``; numbers with any fraction or
exponent, with or without integers, give ``double``; only booleans give
``boolean``; text, nested values, any mix of kinds, or only nulls give
``string``.
"""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.json_lines import is_json_object

logger = logging.getLogger(__name__)


def _kind(variant_type):
    t = variant_type
    return (
        F.when(t == "VOID", F.lit(None).cast("string"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("frac"))
        .when(t == "BOOLEAN", F.lit("bool"))
        .when(t == "STRING", F.lit("text"))
        .otherwise(F.lit("nested"))
    )


def infer_schema(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """``(column_name, data_type)`` for every top-level field of the object lines."""
    objects = (
        lines.where(is_json_object(F.col("line")))
        .select(F.try_parse_json("line").alias("v"))
        .where(F.schema_of_variant("v").startswith("OBJECT"))
    )
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select(
        F.col("key").alias("column_name"), _kind(F.schema_of_variant("value")).alias("kind")
    )
    kinds = fields.groupBy("column_name").agg(F.collect_set("kind").alias("kinds"))

    def only(*allowed: str):
        return F.size(F.array_except("kinds", F.array(*[F.lit(k) for k in allowed]))) == 0

    data_type = (
        F.when(F.size("kinds") == 0, F.lit("string"))
        .when(only("int"), F.lit("bigint"))
        .when(only("int", "frac"), F.lit("double"))
        .when(only("bool"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return kinds.select("column_name", data_type.alias("data_type"))


def register_raw_table(
    spark: SparkSession,
    schema_rows: list[tuple[str, str]],
    location: str,
    table: str = "raw_sales",
    files: str = "*.json",
) -> None:
    """Create or refresh the catalog's view of the raw files below ``location``.

    ``<table>_lines`` is an external text table over the files whose names fit the pattern
    ``files``; the view ``table`` reads each of its lines that is a JSON object as one row.
    Other lines, which a JSON table would turn into empty rows, give none.  The catalog resolves names case-insensitively and so cannot hold fields
    whose names differ only in case; those are an error.
    """
    names = Counter(name.lower() for name, _ in schema_rows)
    if clashing := sorted(name for name, _ in schema_rows if names[name.lower()] > 1):
        raise ValueError(f"fields differ only in case: {', '.join(clashing)}")
    cols = ", ".join(f"`{name.replace('`', '``')}` {dtype}" for name, dtype in sorted(schema_rows))
    lines = raw_lines(spark, location, f"{table}_lines", files)
    alone = "json_object_keys(value) IS NOT NULL AND json_array_length('[' || value || ']') = 1 AND try_parse_json(value) IS NOT NULL"
    ddl = (cols or "`none` STRING").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS SELECT inline(array(from_json(value, '{ddl}'))) FROM `{lines}` WHERE {alone}")


def raw_lines(spark: SparkSession, location: str, table: str, files: str = "*.json") -> str:
    """Create or refresh an external table over the lines of all files below ``location``; return its name."""
    spark.sql(f"DROP TABLE IF EXISTS `{table}`")
    options = f"OPTIONS (recursiveFileLookup 'true', pathGlobFilter '{files}', lineSep '\\n')"
    spark.sql(f"CREATE TABLE `{table}` (value STRING) USING text {options} LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE `{table}`")
    return table


def catalog_raw_files(spark: SparkSession, location: str, table: str = "raw_sales", files: str = "*.json") -> DataFrame:
    """Infer the schema of the raw files below ``location`` and register them as ``table``.

    Run it again to take up new files and fields.  Returns ``column_name, data_type`` of
    every field.  Fields whose names differ only in case are returned too, but the catalog
    cannot hold them; the table then stays as it was, with a warning.
    """
    lines = spark.table(raw_lines(spark, location, f"{table}_lines", files))
    fields = infer_schema(spark, lines.select(F.col("value").alias("line")))
    rows = [tuple(r) for r in fields.collect()]
    try:
        register_raw_table(spark, rows, location, table, files)
    except ValueError as problem:
        logger.warning("%s is not registered: %s", table, problem)
    return spark.createDataFrame(rows, "column_name string, data_type string")
