"""Fitting rates to documents that belong to several domains, made up for these tests."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from saleslake.llm.mixing import fit_rates, mix_documents, with_words


def test_rates_are_the_best_with_no_text_lost(spark, caplog):
    made = [([0.9, 0.1], 1)] * 100 + [([0.1, 0.9], 1)] * 20
    members = spark.createDataFrame(made, "membership array<double>, tokens long")
    with caplog.at_level(logging.WARNING):
        rates = members.select("membership", fit_rates(members, [1.0, 1.0]).alias("rate")).distinct().collect()
    found = {r["membership"][0]: r["rate"] for r in rates}
    # The domains hold 92 and 28 tokens, and 92 of each are wanted.  With the first kind at
    # rate 1 and the second at b, the errors are 2b - 2 and 18b - 82, weighted by 1/92 and 1/28.
    best = (2 * 2 / 92 + 18 * 82 / 28) / (2 * 2 / 92 + 18 * 18 / 28)
    assert found[0.9] == 1
    assert found[0.1] == pytest.approx(best, abs=1e-3)
    assert "off by 0.039 of the mixture" in caplog.text


def test_only_words_count(spark):
    texts = [(" a b ", 2), ("\n\n", 0), ("", 0), (None, 0), ("one\ttwo\n three", 3)]
    for row in with_words(spark.createDataFrame(texts, "text string, n int")).collect():
        assert len(row["_words"]) == row["n"]


def test_copies_are_apart(spark):
    docs = spark.createDataFrame([(k, f"word{k} " * 20, "x") for k in range(200)], "doc_id long, text string, source string")
    labelled = docs.select("text", F.lit("x").alias("domain"))
    mixed = mix_documents(docs.unionByName(docs), labelled, {"x": 1.0})
    assert mixed.columns == docs.columns and mixed.count() == 400
    assert mix_documents(docs.where("false"), labelled, {"x": 1.0}).collect() == []
