"""Quality scores that depend on nothing but a document's own text and the labels."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saleslake.llm import quality
from saleslake.llm.quality import score_quality, text_features

GOOD, BAD = "A plain sentence with several different words in it. ", "BUY!!! ### buy $$$ "


def test_neighbours_do_not_matter():
    texts = ["b b a", "a c", "", None, "a c", "c a b"]
    together = text_features(pa.array([t or "" for t in texts]))
    for row, text in zip(together, texts):
        assert (row == text_features(pa.array([text or ""]))[0]).all()
    assert (together[1] == together[4]).all()


def test_threshold_comes_from_all_labels(spark, monkeypatch):
    rng = random.Random(2)
    text = lambda k: " ".join(rng.choices([GOOD, BAD, "x" * rng.randrange(1, 40)], [3, 1, 2] if k % 3 else [1, 3, 2], k=rng.randrange(5, 50)))
    rows = [(k, text(k), int(k % 3 > 0)) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels, scores = docs.select("doc_id", "quality"), []
    for size in (100, 20_000):
        monkeypatch.setattr(quality, "SAMPLE_ROWS", size)
        scores.append(score_quality(docs, labels).agg(F.sum((F.col("score") < 0.5).cast("long"))).first()[0])
    # A third of all labels is bad, so a third of the scores lies below the threshold, whatever was fitted on.
    assert scores == [pytest.approx(300, abs=12)] * 2
