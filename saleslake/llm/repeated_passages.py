"""Removal of passages that earlier documents already contain.

A word goes when it lies in a window of 50 consecutive words whose word
sequence also starts in a document with a smaller id.  Windows are judged on
the input, so a removal never hides another one.

Seen as a de Bruijn graph, every window is an edge between its first and last
49 words, and a document is a path.  Listing all edges would multiply the
corpus, so paths are compacted first:

1. Windows that share their smallest ten-word k-mer follow each other in a
   text.  Such a stretch of the path becomes one row with the hash of all its
   words, and with those of the stretches before and after it.
2. Over the whole corpus, the different neighbours of each repeated stretch are
   counted.  Where one stretch always follows another, and that one is always
   followed by it, the path does not branch, and a join marks the two as one path.
3. A path occurs as a whole or not at all.  Where it occurs in several documents, it
   is a repeat in all but the first, one row from its first to its last window.
4. Where one k-mer has stretches that differ, a repeat begins or ends inside.  Only
   there are single windows compared, once for each distinct stretch, at the
   coordinates the rows carry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.tables import map_batches, stored
from saleslake.llm.words import int64, mix, split_words, text_slices, window_hashes, word_hashes

WINDOW = 50
KMER = 10
BASE = 0xD1342543DE82EF95
OTHER_BASE = 0x2545F4914F6CDD1D
#: Text handled at once; each of its words takes some two hundred bytes here.
SLICE_BYTES = 1 << 20
ROW_KEY = ["doc_id", "text_key"]


def _smallest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, by doubling."""
    n, run, length = len(values) - size + 1, values, 1
    while length * 2 <= size:
        run, length = np.minimum(run[:-length], run[length:]), length * 2
    return np.minimum(run[:n], run[size - length : size - length + n])


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to ``n`` of ``base``, modulo 2**64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _stretches(hashes: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one smallest k-mer: document, k-mer, hash of the words, first and last window."""
    if len(hashes) < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    kmer = min(KMER, window)
    least = _smallest_in_window(mix(window_hashes(hashes, kmer, BASE)), window - kmer + 1)
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    doc = np.repeat(np.arange(len(n_windows)), n_windows)
    within = np.arange(len(doc)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    at = offsets[doc] + within
    anchor = least[at]
    new = np.ones(len(doc), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    powers, inverse = _powers(BASE, len(hashes)), _powers(pow(BASE, -1, 2**64), len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    start, stop = at[first], at[last] + window
    content = mix((sums[stop] - sums[start]) * inverse[start] + mix((stop - start).astype(np.uint64)))
    return doc[first], anchor[first], content, within[first], within[last]


def _list_stretches(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, SLICE_BYTES):
                words = split_words(texts)
                doc, anchor, content, first, last = _stretches(word_hashes(words), words.offsets, window)
                # Whether a stretch is its text's first, and with one more at the end, its last.
                ends = np.ones(len(doc) + 1, bool)
                ends[1:-1] = doc[1:] != doc[:-1]
                before, after = np.roll(content, 1), np.roll(content, -1)
                doc = pa.array(doc)
                yield pa.record_batch(
                    [
                        rows.column(0).take(doc),
                        rows.column(2).take(doc),
                        int64(anchor),
                        int64(content),
                        pa.array(before.view(np.int64), mask=ends[:-1]),
                        pa.array(after.view(np.int64), mask=ends[1:]),
                        pa.array(first.astype(np.int32)),
                        pa.array(last.astype(np.int32)),
                    ],
                    names=["doc_id", "text_key", "kmer", "content", "before", "after", "first", "last"],
                )

    schema = "doc_id long, text_key long, kmer long, content long, before long, after long, first int, last int"
    return map_batches(docs, run, schema)


def _list_windows(docs: DataFrame, window: int) -> DataFrame:
    """Each window of the asked stretches (``asked``: first and last window) with a 128-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, SLICE_BYTES):
                words = split_words(texts)
                hashes = word_hashes(words)
                a, b = (mix(window_hashes(hashes, window, base)) for base in (BASE, OTHER_BASE))
                asked = [[(x["first"], x["last"]) for x in own] for own in rows.column(3).to_pylist()]
                doc = np.repeat(np.arange(len(asked)), [sum(z - y + 1 for y, z in own) for own in asked])
                ranges = [np.arange(y, z + 1) for own in asked for y, z in own]
                at = np.concatenate(ranges) if ranges else np.zeros(0, np.int64)
                place, doc = words.offsets[doc] + at, pa.array(doc)
                yield pa.record_batch(
                    [rows.column(0).take(doc), rows.column(2).take(doc), int64(a[place]), int64(b[place]), pa.array(at.astype(np.int32))],
                    names=["doc_id", "text_key", "a", "b", "at"],
                )

    return map_batches(docs, run, "doc_id long, text_key long, a long, b long, at int")


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """Remove the words under the repeated windows (``repeats``: first and last window)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, SLICE_BYTES):
                kept, counts, gone = [], [], []
                for text, repeats in zip(texts.to_pylist(), rows.column(2).to_pylist()):
                    words = text.encode().split()
                    covered = np.zeros(len(words) + 1, np.int64)
                    for x in repeats or ():
                        covered[x["first"]] += 1
                        covered[x["last"] + window] -= 1
                    keep = np.cumsum(covered[:-1]) == 0
                    counts.append(len(words))
                    gone.append(int(len(words) - keep.sum()))
                    kept.append(b" ".join(w for w, k in zip(words, keep) if k) if gone[-1] else b" ".join(words))
                yield pa.record_batch(
                    [rows.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(gone)],
                    names=["doc_id", "text", "n_words", "n_removed"],
                )

    return map_batches(docs, run, "doc_id long, text string, n_words long, n_removed long")


def _only(neighbour: str) -> Column:
    """Aggregate: the neighbour that all occurrences have, null if they differ or one has none."""
    same = (F.min(neighbour) == F.max(neighbour)) & (F.count(neighbour) == F.count("*"))
    return F.when(same, F.min(neighbour))


def _mark_paths(shared: DataFrame) -> DataFrame:
    """Each distinct stretch with its first document, and whether it continues a path that doesn't branch."""
    nodes = shared.groupBy("kmer", "content").agg(
        F.min("doc_id").alias("first_doc"), _only("before").alias("before"), _only("after").alias("after")
    )
    nodes = stored(nodes, "distinct_stretches")
    # A stretch has one such neighbour at most, so no key of this join is frequent.
    ahead = nodes.where("after IS NOT NULL").select(F.col("content").alias("before"), F.col("after").alias("content"))
    joined = ahead.distinct().withColumn("continues", F.lit(True))
    marked = nodes.drop("after").join(joined, ["before", "content"], "left")
    return stored(marked.select("kmer", "content", "first_doc", F.coalesce("continues", F.lit(False)).alias("continues")), "paths")


def _compact(repeated: DataFrame) -> DataFrame:
    """One row for each occurrence of a path, from its first to its last window."""
    in_text = Window.partitionBy(*ROW_KEY).orderBy("first")
    path = F.sum(F.when(F.col("continues"), 0).otherwise(1)).over(in_text)
    paths = repeated.withColumn("path", path).groupBy(*ROW_KEY, "path")
    return paths.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("path")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut passages of at least ``window`` words that a document with a smaller id contains.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id, text`` (the kept words, joined by single
    spaces), ``n_words, n_removed``.

    Null and empty texts have no words.  Documents shorter than a window stay
    whole.  Repeats within a document, and between rows that share a ``doc_id``,
    stay.  A row without a ``doc_id`` stays whole and removes nothing elsewhere.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    stretches = stored(_list_stretches(rows.where("doc_id IS NOT NULL"), window), "stretches")

    kmers = stretches.groupBy("kmer").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("branches")
    )
    # Aggregates are stored before they are joined with their own input, as Spark can split a
    # frequent key over several tasks only then.
    kmers = stored(kmers.where("n > 1").drop("n"), "shared_kmers")
    shared = stored(stretches.join(kmers, "kmer"), "shared_stretches")
    placed = shared.drop("before", "after").join(_mark_paths(shared), ["kmer", "content"])
    whole = _compact(placed.where("first_doc < doc_id"))

    asked = (
        placed.where("first_doc = doc_id AND branches")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("first", "last")).alias("asked"))
    )
    windows = stored(
        _list_windows(rows.join(asked, ROW_KEY).select("doc_id", "text", "text_key", "asked"), window), "windows"
    )
    least = windows.groupBy("a", "b").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    least = stored(least.where("first_doc < last_doc"), "repeated_windows")
    partly = windows.join(least, ["a", "b"]).where("first_doc < doc_id")

    repeats = (
        whole.union(partly.select(*ROW_KEY, F.col("at").alias("first"), F.col("at").alias("last")))
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("first", "last")).alias("repeats"))
    )
    return _cut(rows.join(repeats, ROW_KEY, "left").select("doc_id", "text", "repeats"), window)
