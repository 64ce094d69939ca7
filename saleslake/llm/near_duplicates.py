"""Near-duplicate documents by a multi-index join of MinHash signatures.

A document's set holds its distinct shingles of five consecutive words.  Two
documents are linked when their sets overlap by at least the threshold
(Jaccard similarity 0.85 unless set otherwise), and a group is everything
reachable over links.

How links are found:

1. Each set gets a signature of ``chunks * chunk_size`` b-bit symbols, one per
   MinHash function.  Two sets with similarity J differ in a symbol with
   probability 1 - J.
2. The signature is cut into chunks.  By the pigeonhole principle, signatures
   that differ in at most ``2 * chunks - 1`` symbols have a chunk with at most
   one differing symbol.  Enumerating the possible place of that error in each
   chunk gives keys on which every such pair meets.  There are as many chunks as
   it takes for a pair at the threshold to miss all its keys less than twice in a
   million.
3. Documents that meet are gathered into candidate groups, as connected
   components over each document and the smallest id on its key, so that no
   pairs are listed within a key.
4. Inside a candidate group the full shingle sets decide.  Groups are cut into
   blocks of bounded size, every two blocks are compared by one task, and a task
   returns only links that connect its documents, not all pairs.

Equal sets are reduced to one representative before step 4.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.components import connected_components
from saleslake.llm.tables import map_batches, stored
from saleslake.llm.words import int64, mix, split_words, text_slices, window_hashes, word_hashes

SHINGLE_WORDS = 5
SYMBOL_BITS = 16
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1 << 18
#: Share of the pairs at the threshold that may miss all their keys.
MISSED = 2e-6


def chunks_needed(percent: int, chunk_size: int) -> int:
    """The fewest chunks with which pairs at the threshold are missed no more often than ``MISSED``."""
    same = percent / 100
    no_key = 1 - same**chunk_size - chunk_size * (1 - same) * same ** (chunk_size - 1)
    return math.ceil(math.log(MISSED) / math.log(no_key)) if no_key > 0 else 1


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; ASCII letters are lower-cased.

    A text of one to four words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words)
    shingles = mix(window_hashes(hashes, SHINGLE_WORDS, 0x9E3779B97F4A7C15))
    sets = []
    for start, stop in zip(words.offsets[:-1], words.offsets[1:]):
        if stop - start >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[start : stop - SHINGLE_WORDS + 1]))
        else:
            whole = window_hashes(hashes[start:stop], max(1, stop - start), 0x9E3779B97F4A7C15)
            sets.append(mix(whole + np.uint64(stop - start)))
    return sets


def _signature_keys(sets: list[np.ndarray], chunks: int, chunk_size: int) -> np.ndarray:
    """For each non-empty set, the keys of its signature: one per chunk and place of an error."""
    random = np.random.default_rng(20250301)
    functions = random.integers(0, 2**63, (2, chunks * chunk_size), np.uint64) * np.uint64(2) + np.uint64(1)
    weights = random.integers(0, 2**63, (chunks, chunk_size), np.uint64) * np.uint64(2) + np.uint64(1)
    places = random.integers(0, 2**63, (chunks, chunk_size), np.uint64)
    values = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    symbols = np.empty((len(sets), chunks * chunk_size), np.uint64)
    for k, (a, b) in enumerate(functions.T):
        symbols[:, k] = np.minimum.reduceat(values * a + b, starts)
    symbols = (mix(symbols) >> np.uint64(64 - SYMBOL_BITS)).reshape(len(sets), chunks, chunk_size)
    terms = mix(symbols + places) * weights
    return mix(terms.sum(axis=2, keepdims=True, dtype=np.uint64) - terms + places).reshape(len(sets), -1)


def sketch(docs: DataFrame, chunks: int, chunk_size: int) -> DataFrame:
    """Per document its set size, a 128-bit identity of its set and its signature keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                sets = shingle_sets(texts)
                filled = [s for s in sets if len(s)]
                keys = _signature_keys(filled, chunks, chunk_size) if filled else np.zeros((0, 1), np.uint64)
                width = np.array([chunks * chunk_size if len(s) else 0 for s in sets], np.int32)
                ids = [np.array([f(s) for s in sets], np.uint64) for f in (_sum, lambda s: _sum(mix(s)))]
                yield pa.record_batch(
                    [
                        rows.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *map(int64, ids),
                        pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(width))).astype(np.int32), int64(keys.ravel())),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return map_batches(
        docs.select("doc_id", "text"), run, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
    )


def _sum(values: np.ndarray) -> np.uint64:
    return values.sum(dtype=np.uint64)


def _linked_groups(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int):
    """Links that connect the documents of two blocks as the full sets do.

    ``left`` and ``right`` mark the members of the two blocks (the same for
    documents compared within their own block).
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    rows, cols = np.flatnonzero(left), np.flatnonzero(right)
    at_row, at_col = np.full(len(sets), -1), np.full(len(sets), -1)
    at_row[rows], at_col[cols] = np.arange(len(rows)), np.arange(len(cols))
    common = np.zeros((len(rows), len(cols)), np.float32)
    width = 2048
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        who, what = owner[a:b], column[a:b] - first
        wide = int(what[-1]) + 1
        one, two = np.zeros((len(rows), wide), np.float32), np.zeros((len(cols), wide), np.float32)
        one[at_row[who][at_row[who] >= 0], what[at_row[who] >= 0]] = 1
        two[at_col[who][at_col[who] >= 0], what[at_col[who] >= 0]] = 1
        common += one @ two.T
    either = sizes[rows][:, None] + sizes[cols][None, :] - common
    i, j = np.nonzero(100 * common >= percent * either)
    i, j = rows[i], cols[j]
    # Only what connects the documents leaves the task: each one's smallest reachable id.
    i, j = np.concatenate((i, j)), np.concatenate((j, i))
    label = ids.copy()
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        if (new == label).all():
            break
        label = new
    far = label != ids
    return ids[far], label[far]


def links_within(members: DataFrame, percent: int) -> DataFrame:
    """Compare the shingle sets in each candidate group, block by block.

    ``members`` has ``doc_id, text, grp, n_blocks``.  Every document goes to
    the tasks that compare its block with each block of its group.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                found = shingle_sets(texts)
                yield pa.record_batch(
                    [rows.column(0), rows.column(2), rows.column(3), pa.array([s.tobytes() for s in found], pa.binary())],
                    names=["doc_id", "grp", "n_blocks", "shingles"],
                )

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """(block, other block, rows) of one task at a time; rows arrive sorted by task."""
        now, rows = None, []
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            for key, own, doc_id, shingles in zip(keys, *(batch.column(i).to_pylist() for i in range(3, 6))):
                if key != now:
                    if len(rows) > 1:
                        yield now, rows
                    now, rows = key, []
                rows.append((own, doc_id, np.frombuffer(shingles, np.uint64)))
        if len(rows) > 1:
            yield now, rows

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, one, other), rows in groups(batches):
            block = np.array([r[0] for r in rows])
            ids = np.array([r[1] for r in rows], np.int64)
            a, b = _linked_groups(ids, [r[2] for r in rows], block == one, block == other, percent)
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    with_sets = map_batches(
        members.select("doc_id", "text", "grp", "n_blocks"), sets, "doc_id long, grp long, n_blocks int, shingles binary"
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    dealt = with_sets.withColumn("block", block).select(
        "grp", "block", "doc_id", "shingles", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    )
    task = [F.col("grp"), F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")]
    dealt = dealt.select(*task, "block", "doc_id", "shingles")
    dealt = dealt.repartition("grp", "one", "two").sortWithinPartitions("grp", "one", "two")
    return map_batches(dealt, compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, chunks: int | None = None, chunk_size: int = 6) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Documents are linked when ``100 * intersection >= percent * union`` of
    their shingle sets.  ``chunks`` follows from the threshold unless given.
    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.

    Null and empty texts have no shingles and are linked with nothing.  Rows
    that repeat a ``doc_id`` count as one document.  A row without a ``doc_id``
    is returned with a null ``component_id`` and kept.  An empty table gives an
    empty result.
    """
    sketches = stored(sketch(docs, chunks or chunks_needed(percent, chunk_size), chunk_size), "sketches")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")

    identity = ["n_shingles", "set_a", "set_b"]
    # Aggregates are stored before they are joined with their own input, as Spark can split a
    # frequent key over several tasks only then.
    classes = stored(filled.groupBy(*identity).agg(F.min("doc_id").alias("first_id")), "distinct_sets")
    alike = stored(filled.join(classes, identity).select("doc_id", "first_id", "n_shingles"), "equal_sets")
    copies = alike.where("first_id < doc_id").select("doc_id", "first_id")

    keys = filled.select("doc_id", F.explode("keys").alias("key"))
    met = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    met = stored(met.select("key", "low"), "shared_keys")
    candidates = connected_components(keys.join(met, "key").select("doc_id", "low"))

    representatives = alike.where("first_id = doc_id").select("doc_id", "n_shingles").distinct()
    placed = representatives.join(candidates.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "grp", F.coalesce("component", "doc_id")
    )
    groups = placed.groupBy("grp").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s")).where("n > 1")
    n_blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("s") / BLOCK_SHINGLES)).cast("int")
    groups = stored(groups.select("grp", n_blocks.alias("n_blocks")), "candidate_groups")
    members = placed.join(groups, "grp").select("doc_id", "grp", "n_blocks")
    links = links_within(docs.select("doc_id", "text").join(members, "doc_id"), percent)

    components = connected_components(links.union(copies)).withColumnRenamed("id", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("doc_id")), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat a ``doc_id`` all are kept or none.  The columns are those of ``docs``.
    """
    dropped = near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
