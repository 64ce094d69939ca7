"""Document quality by pairwise preferences.

Labelled documents give preference pairs: a good one is preferred to a bad one.
Following Bradley and Terry, the probability that one document is preferred to
another is the logistic function of their difference in score, and a score is
linear in what can be measured of a text: repetition, capitals, symbols, word
lengths.  The weights minimise the logistic loss on feature differences.  The
quantile of the scores at the labelled share of bad documents then becomes the
threshold between good and bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.linear import fit_logistic, sigmoid
from saleslake.llm.tables import map_batches, stored
from saleslake.llm.words import split_words, text_slices

#: Most labelled rows that a model is fitted on, and preference pairs drawn from them.
SAMPLE_ROWS = 20_000
PAIRS = 100_000

#: Properties of single words, averaged over a document.
WORD_PATTERNS = (r"^[^\p{L}\p{N}]+$", r"[!?]{2,}$", r"[#$%&*|~^<>{}=_\\]", r"[0-9]", r"[.,;:!?]$")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of measurements for each text; empty texts have zeros only."""
    words = split_words(texts)
    n_docs = len(words.offsets) - 1
    n = np.diff(words.offsets)
    doc = np.repeat(np.arange(n_docs), n)
    distinct = pa.array(words.distinct, pa.string())
    length = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(float)
    upper = pc.and_(pc.utf8_is_upper(distinct), pc.greater(pc.utf8_length(distinct), 1))
    flags = [upper, *(pc.match_substring_regex(distinct, p) for p in WORD_PATTERNS)]
    of_word = [length / 10, (length > 15).astype(float), *(f.to_numpy(zero_copy_only=False).astype(float) for f in flags)]
    total = np.maximum(n, 1)
    shares = [np.bincount(doc, values[words.codes], n_docs) / total for values in of_word]

    def repeats(distance: int) -> np.ndarray:
        same = (words.codes[distance:] == words.codes[:-distance]) & (doc[distance:] == doc[:-distance])
        return np.bincount(doc[distance:][same], minlength=n_docs) / total

    size = max(len(words.distinct), 1)
    used = np.bincount(np.unique(doc * size + words.codes) // size, minlength=n_docs)
    inside = doc[1:] == doc[:-1]
    pairs = np.unique(((doc[1:] * size + words.codes[1:]) * size + words.codes[:-1])[inside]) // size // size
    fresh = np.bincount(pairs, minlength=n_docs) / total
    base = [*shares, repeats(1), used / np.sqrt(total) / 10, 1 - np.minimum(fresh, 1), np.log1p(n) / 10]
    base = np.column_stack(base) * (n > 0)[:, None]
    return np.column_stack((base, np.sqrt(base), n == 0)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Weights for a score and the threshold between bad and good."""

    weights: np.ndarray
    threshold: float = 0.0

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; documents at or above 0.5 count as good."""
        return sigmoid(features.astype(float) @ self.weights - self.threshold)


def fit_preferences(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a score, fitted to preference pairs of good over bad rows.

    Without both kinds of rows nothing can be preferred, and all weights are 0.
    """
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return np.zeros(features.shape[1])
    random = np.random.default_rng(17)
    spread = np.maximum(features.std(axis=0), 1e-3)
    pairs = (features[random.choice(better, PAIRS)] - features[random.choice(worse, PAIRS)]) / spread
    preferred = random.random(PAIRS) < 0.5
    weights = fit_logistic(np.where(preferred[:, None], pairs, -pairs), preferred, 1e-4)[:-1] / spread
    return weights.astype(float)


def threshold(labelled: DataFrame, weights: np.ndarray) -> float:
    """The quantile of the scores of ``features, q`` at the share of bad rows.

    It lies halfway between the scores on either side, where labels agree with the score.
    """
    n, bad = labelled.agg(F.count("*"), F.sum((F.col("q") != 1).cast("long"))).first()
    if not bad or bad == n:
        return 0.0
    products = F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
    score = F.aggregate(products, F.lit(0.0), lambda a, b: a + b)
    places = [(bad - 0.5) / n, (bad + 0.5) / n]
    return sum(labelled.agg(F.percentile_approx(score, places, 1_000_000)).first()[0]) / 2


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Score documents between 0 and 1; higher means likelier good.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns are ignored.  Only labels for
    which ``learn_from``, a condition on ``doc_id``, holds are used.  The weights
    are fitted on at most ``SAMPLE_ROWS`` of those, taken in the order of a hash;
    the threshold comes from all of them.  Returns ``doc_id, score`` for each input row.

    Null and empty texts get the score that the labels suggest for empty texts.
    Labels that are null, or contradict each other for a ``doc_id``, are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                features = text_features(texts)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), features.shape[1])
                yield pa.record_batch([rows.column(0), lists.cast(pa.list_(pa.float32()))], names=["doc_id", "features"])

    measured = stored(map_batches(docs.select("doc_id", "text"), run, "doc_id long, features array<float>"), "measured")
    known = labels.where(learn_from) if learn_from is not None else labels
    known = known.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("q"), F.max("quality").alias("r"))
    labelled = stored(measured.join(known.where("q = r"), "doc_id").select("doc_id", "features", "q"), "labelled_features")
    in_order = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "features")
    sample = in_order.limit(SAMPLE_ROWS).select("features", "q").toPandas()
    model = None
    if len(sample):
        weights = fit_preferences(np.array(sample["features"].tolist(), np.float32), sample["q"].to_numpy() == 1)
        model = QualityModel(weights, threshold(labelled, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            values = batch.column(1).flatten().to_numpy().reshape(rows, -1) if rows else np.zeros((0, 1))
            yield pa.record_batch(
                [batch.column(0), pa.array(model(values) if model and rows else np.full(rows, 0.5))], names=["doc_id", "score"]
            )

    return map_batches(measured, score, "doc_id long, score double")
