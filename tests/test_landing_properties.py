"""Property: any text survives landing as JSON Lines and parsing back."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saleslake.operators.synth import land_batch
from saleslake.schemas import RECORD_FIELDS
from saleslake.session import new_run_dir
from saleslake.sources.raw import parse_raw_lines

# Arbitrary names, including control characters, quotes, backslashes and
# characters outside the basic plane; surrogates cannot be stored as UTF-8.
NAMES = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=st.lists(st.one_of(st.none(), NAMES), min_size=1, max_size=40))
def test_any_text_round_trips(spark, names):
    rows = [
        (f"t{i}", dt.date(2025, 3, 1), "S1", name, "City", "P1", name, "Cat", "C1", name, i % 5, f"{i}.5" if i % 3 else "FREE", i * 1.5, name)
        for i, name in enumerate(names)
    ]
    schema = ", ".join(
        f"{c} {'date' if c == 'date' else 'int' if c == 'quantity_sold' else 'double' if c == 'total_amount' else 'string'}"
        for c in RECORD_FIELDS
    )
    records = spark.createDataFrame(rows, schema)
    folder = land_batch(spark, records, new_run_dir(spark, "prop_land"), dt.datetime(2025, 3, 2, 1, 2, 3))
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.regexp_extract(F.col("_metadata.file_path"), "(raw/sales/.*)$", 1).alias("source_file"),
        F.lit(1).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    back = parse_raw_lines(lines).select(*RECORD_FIELDS)
    want = records.select(
        *[
            F.when(F.col(c) == "FREE", None).otherwise(F.col(c)).cast("double").alias(c)
            if c == "unit_price"
            else F.col(c).cast("string").alias(c)
            if c == "date"
            else F.col(c)
            for c in RECORD_FIELDS
        ]
    )
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
