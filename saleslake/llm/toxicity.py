"""Toxicity categories by a chain of linear classifiers.

The categories are predicted in a fixed order.  Each classifier sees the words of
a text and the probabilities of all earlier categories.  In training those
probabilities come from models that did not see the row, so that later
classifiers learn how far the earlier ones can be trusted.

A text's features are its words and their first four and five letters, which
also catch endings that no labelled text has.  The labelled sample picks the
words that tell the categories apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.linear import fit_logistic, sigmoid
from saleslake.llm.tables import map_batches
from saleslake.llm.words import Words, mix, split_words, text_slices

#: Most labelled rows that the chain is fitted on.
SAMPLE_ROWS = 8_000
SELECTED = 1_000
FOLDS = 3
PENALTY = 1e-6
STEPS = 500
BITS = 20


def _features_of_words(words: Words) -> np.ndarray:
    """Three hashed features for each distinct word: itself and two prefixes, without case and punctuation."""
    digest, out = xxhash.xxh3_64_intdigest, np.empty((len(words.distinct), 3), np.uint64)
    for k, word in enumerate(words.distinct):
        stem = word.lower().strip(".,;:!?\"'()[]*#$%&|<>")
        out[k] = digest(stem), digest(stem[:4], 4), digest(stem[:5], 5)
    return (mix(out) >> np.uint64(64 - BITS)).astype(np.int64)


def _vocabulary(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words: the text and the word's code.

    A few toxic words make a text toxic however long it is, so a word counts once
    and not in proportion to the length.
    """
    size = max(len(words.distinct), 1)
    doc = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    return np.divmod(np.unique(doc * size + words.codes), size)


@dataclass(frozen=True)
class Chain:
    """One row of weights per category: over the hashed features, earlier categories and a constant."""

    categories: tuple[str, ...]
    features: np.ndarray
    weights: tuple[np.ndarray, ...]

    def tables(self) -> np.ndarray:
        """The weight of every hashed feature for each category."""
        out = np.zeros((len(self.categories), 1 << BITS), np.float32)
        for row, w in zip(out, self.weights):
            row[self.features] = w[: len(self.features)]
        return out

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        """Chain the categories, given each text's weighted words for each category."""
        out = np.zeros_like(sums, dtype=float)
        for k, w in enumerate(self.weights):
            out[:, k] = sigmoid(sums[:, k] + out[:, :k] @ w[len(self.features) : -1] + w[-1])
        return out


def fit_chain(rows: list[np.ndarray], targets: np.ndarray, categories: tuple[str, ...]) -> Chain:
    """Fit the chain to texts given as the hashed features of their distinct words."""
    n = len(rows)
    owner = np.repeat(np.arange(n, dtype=np.int32), [len(r) for r in rows])
    flat = np.concatenate(rows)
    present = np.unique(owner.astype(np.int64) << BITS | flat)
    has, feature = (present >> BITS).astype(np.int32), (present & ((1 << BITS) - 1)).astype(np.int32)
    del present
    total = np.bincount(feature, minlength=1 << BITS)
    gain = np.zeros(1 << BITS)
    for y in targets.T:
        hits, share = np.bincount(feature, y[has], 1 << BITS), y.mean()
        gain = np.maximum(gain, np.abs(hits - total * share) / np.sqrt(total * share * (1 - share) + 1))
    chosen = np.sort(np.argsort(-gain, kind="stable")[:SELECTED])
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen)), np.float32)
    kept = place[flat] >= 0
    np.add.at(x, (owner[kept], place[flat[kept]]), 1)

    fold, earlier, weights = np.arange(n) % FOLDS, np.zeros((n, 0), np.float32), []
    for step, y in enumerate(targets.T.astype(np.float32), 1):
        inputs = np.column_stack((x, earlier))
        weights.append(fit_logistic(inputs, y, PENALTY, STEPS, balanced=True))
        unseen = np.zeros(n, np.float32)
        for k in range(FOLDS if step < len(categories) else 0):
            w = fit_logistic(inputs[fold != k], y[fold != k], PENALTY, STEPS, balanced=True)
            unseen[fold == k] = sigmoid(inputs[fold == k] @ w[:-1] + w[-1])
        earlier = np.column_stack((earlier, unseen))
    return Chain(categories, chosen, tuple(weights))


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """The probability of each category for each document.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and a 0/1
    column for each of ``categories``, which are predicted in that order.  At most
    ``SAMPLE_ROWS`` labelled documents, in the order of a hash, are learnt from.
    Returns ``doc_id`` and one column per category for each input row.

    Null and empty texts get what the chain gives for no words.  Labels that are
    null or repeat a ``doc_id`` are left out.  Without labels all probabilities
    are 0.
    """
    known = labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id")
    known = known.agg(F.count("*").alias("n"), *(F.max(c).alias(c) for c in categories)).where("n = 1").drop("n")
    # At most SAMPLE_ROWS small rows, so every task can hold them.
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                words = split_words(texts)
                doc, code = _vocabulary(words)
                features = _features_of_words(words).astype(np.int32)[code]
                ends = np.searchsorted(doc, np.arange(rows.num_rows + 1)) * 3
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(features.ravel()))
                yield pa.record_batch([lists, rows.column(2)], names=["features", "target"])

    joined = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", F.array(*categories).alias("target"))
    learnt = map_batches(joined, list_features, "features array<int>, target array<int>").toArrow()
    chain = None
    if learnt.num_rows:
        rows = [r.values.to_numpy() for r in learnt.column("features").combine_chunks()]
        targets = np.array(learnt.column("target").to_pylist())
        chain = fit_chain(rows, targets, categories)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = chain.tables() if chain else None
        for batch in batches:
            for rows, texts in text_slices(batch):
                out = np.zeros((rows.num_rows, len(categories)))
                if chain:
                    words = split_words(texts)
                    doc, code = _vocabulary(words)
                    of_word = tables[:, _features_of_words(words)].sum(axis=2)
                    out = chain.probabilities(np.column_stack([np.bincount(doc, w[code], len(out)) for w in of_word]))
                yield pa.record_batch([rows.column(0), *map(pa.array, out.T)], names=["doc_id", *categories])

    return map_batches(docs.select("doc_id", "text"), score, ", ".join(["doc_id long", *(f"`{c}` double" for c in categories)]))
