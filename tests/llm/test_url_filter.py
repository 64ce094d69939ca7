"""What labelled addresses tell of a suffix, on addresses made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from saleslake.llm.url_filter import judge_urls


def test_every_label_of_a_suffix_counts(spark):
    # Addresses of one form, so that only their suffix tells them apart.
    address = lambda suffix: F.concat(F.lit("https://a."), suffix, F.format_string(".test/%04d", "id"))
    known = spark.range(4000).select(
        address(F.format_string("s%03d", F.col("id") % 200)).alias("url"), (F.col("id") % 200 % 3 > 0).cast("int").alias("blocked")
    )
    rare = spark.range(400).select(address(F.lit("r001")).alias("url"), F.lit(0).alias("blocked"))
    rare = rare.where(F.pmod(F.xxhash64("url"), F.lit(2)) == 1).limit(30)
    pages = [(1, "https://a.r001.test/5000"), (2, "https://a.r002.test/5000")]
    pages = spark.createDataFrame(pages, "page_id long, url string")
    found = {r["page_id"]: r["blocked_probability"] for r in judge_urls(pages, known.union(rare), {}).collect()}
    # The second suffix has no labels.
    assert found[1] < found[2]
