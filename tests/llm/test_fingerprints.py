"""Locating edits from stored fingerprints, on texts made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from saleslake.llm.fingerprints import changed_places, fingerprints, likeness

TEXT = "one, two, one.\nthree, four.\n\nfive, six, seven.\neight.\n\nnine, ten."


def test_changed_places(spark):
    cases = {
        "same": (TEXT, [], []),
        "clause replaced": (TEXT.replace("six", "other"), [(1, 0, 1)], [(1, 0, 1)]),
        "order of clauses": (TEXT.replace("nine, ten.", "ten., nine"), [(2, 0, 0), (2, 0, 1)], [(2, 0, 0), (2, 0, 1)]),
        "repeated once more": (TEXT.replace("one, two", "one, one, two"), [], [(0, 0, 1)]),
        "section inserted": (TEXT.replace("five", "new, part.\n\nfive"), [], [(1, 0, 0), (1, 0, 1), (1, 1, 0)]),
        "paragraph removed": (TEXT.replace("one, two, one.\n", ""), [(0, 0, 0), (0, 0, 1), (0, 0, 2)], []),
        "all removed": ("", None, []),
    }
    rows = spark.createDataFrame([(k, TEXT, v[0]) for k, v in cases.items()], "name string, before string, text string")
    other = fingerprints(rows).withColumnRenamed("fingerprint", "new").withColumn("text", F.col("before"))
    found = fingerprints(other).select(
        "name",
        changed_places(F.col("fingerprint"), F.col("new")).alias("gone"),
        changed_places(F.col("new"), F.col("fingerprint")).alias("added"),
        likeness(F.col("fingerprint"), F.col("new")).alias("likeness"),
    )
    for r in found.collect():
        _, gone, added = cases[r["name"]]
        assert gone is None or [tuple(x) for x in r["gone"]] == gone, r
        assert added is None or [tuple(x) for x in r["added"]] == added, r
        assert (r["likeness"] == 1) == (r["name"] == "same") == (not r["gone"] and not r["added"])
