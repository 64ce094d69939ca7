"""Mixing documents to target weights of domains, by soft membership.

A classifier learnt from a labelled table gives each document a probability for
every domain.  Each document then gets a rate, the number of times it should
occur, so that the expected tokens of every domain match the targets.

The rates minimise the squared distance to the targets by projected gradient
steps.  A document's step depends only on its probabilities, so the state of the
whole fit is one short vector per step: every step is one aggregate over the
documents, and the final rate of a document is computed from its row alone.
Dividing a domain's error by its token total bounds the step, since a document
shares its tokens out among the domains.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import stored
from saleslake.session import new_run_dir

#: Most labelled rows that the classifier is fitted on.
SAMPLE_ROWS = 5_000
FEATURES = 1 << 12
STEPS = 50
TOLERANCE = 1e-6

logger = logging.getLogger(__name__)


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``_words``: the lower-case words of ``text``; a null or empty text has none."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+")
    return docs.withColumn("_words", F.array_remove(words, ""))


@dataclass(frozen=True)
class Domains:
    """The domains that labelled rows exist for, and a classifier if there is a choice."""

    names: list[str]
    model: PipelineModel | None


def learn_domains(labelled: DataFrame, domains: list[str]) -> Domains:
    """Fit a classifier to ``text, domain``, on at most ``SAMPLE_ROWS`` rows; other domains are ignored."""
    sample = with_words(labelled.where(F.col("domain").isin(domains)).limit(SAMPLE_ROWS)).select("_words", "domain")
    sample = stored(sample, "labelled_domains")
    found = {r["domain"] for r in sample.select("domain").distinct().collect()}
    names = [d for d in domains if d in found]
    if len(names) < 2:
        return Domains(names or domains[:1], None)
    index = F.array_position(F.array(*map(F.lit, names)), F.col("domain")) - 1
    hashing = HashingTF(numFeatures=FEATURES, inputCol="_words", outputCol="_counts")
    model = LogisticRegression(
        featuresCol="_counts",
        labelCol="_label",
        probabilityCol="_probability",
        maxIter=50,
        regParam=0.001,
        standardization=False,  # else rare words, which tell little, would count most
        family="multinomial",
    )
    fitted = model.fit(hashing.transform(sample.withColumn("_label", index.cast("double"))))
    # A stored model leaves the training data behind, which a fitted one would send along with each task.
    path = new_run_dir(sample.sparkSession, "domain_model")
    fitted.save(path)
    stored_model = LogisticRegressionModel.load(path).setPredictionCol("").setRawPredictionCol("")
    return Domains(names, PipelineModel([hashing, stored_model]))


def with_membership(docs: DataFrame, domains: Domains) -> DataFrame:
    """Add ``membership``, the probabilities of the domains, and ``tokens``, the number of words."""
    words = with_words(docs)
    scored = domains.model.transform(words) if domains.model else words
    membership = vector_to_array("_probability") if domains.model else F.array(F.lit(1.0))
    scored = scored.withColumns({"membership": membership, "tokens": F.size("_words").cast("long")})
    return scored.drop("_words", "_counts", "_probability")


def rate(steps: list[list[float]], least: float) -> Column:
    """How often a document should occur, given its ``membership``, after the steps taken so far.

    No step leads below ``least``.
    """
    if not steps:
        return F.lit(1.0)
    taken = F.array(*(F.array(*map(F.lit, step)) for step in steps))
    dot = lambda step: reduce(lambda a, b: a + b, (F.col("membership")[k] * step[k] for k in range(len(steps[0]))))
    return F.aggregate(taken, F.lit(1.0), lambda r, step: F.greatest(F.lit(least), r - dot(step)))


def fit_rates(members: DataFrame, weights: list[float], total_tokens: float | None = None) -> Column:
    """Rates at which ``members`` (``membership, tokens``) match the weights of the domains.

    ``total_tokens`` is the size of the mixture.  By default it is the smallest at
    which no domain has to give up text, and no rate is below 1, so that documents
    are repeated rather than lost.  Documents that belong to several domains can
    put the targets out of reach; the error that remains is logged as a warning.
    """
    sums = lambda r: [F.sum(F.col("membership")[k] * F.col("tokens") * r) for k in range(len(weights))]
    share = [w / sum(weights) for w in weights]
    least = 0.0 if total_tokens else 1.0
    steps: list[list[float]] = []
    own = [x or 0.0 for x in members.agg(*sums(F.lit(1.0))).first()]
    total = total_tokens or max(have / want for have, want in zip(own, share) if want > 0)
    now, moved = own, total
    while total > 0:
        errors = [have - want * total for have, want in zip(now, share)]
        error = max(map(abs, errors)) / total
        if error <= TOLERANCE:
            break
        if len(steps) == STEPS or moved <= TOLERANCE * total:
            logger.warning("After %d steps a domain's tokens are off by %.2g of the mixture", len(steps), error)
            break
        steps.append([e / max(o, 1e-9) for e, o in zip(errors, own)])
        before, now = now, members.agg(*sums(rate(steps, least))).first()
        moved = max(abs(a - b) for a, b in zip(now, before))
    return rate(steps, least)


def occurrences(rate: Column, *key: str) -> Column:
    """A whole number of occurrences whose expected value is the rate, fixed by a hash of ``key``."""
    chance = F.pmod(F.xxhash64(*key, F.lit("mixture")), F.lit(1 << 30)) / (1 << 30)
    return F.floor(rate + chance).cast("int")


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Per document its ``tokens``, ``membership``, ``rate`` and ``occurrences`` in a mixture.

    ``docs`` needs ``doc_id`` and ``text``, ``labelled`` needs ``text`` and
    ``domain``; ``targets`` maps each domain to its weight.  Returns one row per
    input row, with ``doc_id``.

    Null and empty texts have no tokens and so do not move the fit; they get the
    rate of a text without evidence for any domain.  Domains without labelled rows
    are left out, and the other weights share the whole.
    """
    domains = learn_domains(labelled, list(targets))
    members = stored(with_membership(docs.select("doc_id", "text"), domains).drop("text"), "memberships")
    rates = fit_rates(members, [targets[d] for d in domains.names])
    return members.withColumn("rate", rates).withColumn("occurrences", occurrences(F.col("rate"), "doc_id"))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as its rate asks for.

    Copies of a document are dealt to different places, so that they do not follow one another.
    Null and empty texts, repeated rows and empty tables are handled as in ``mixing_rates``.
    """
    domains = learn_domains(labelled, list(targets))
    members = stored(with_membership(docs.select("text"), domains).drop("text"), "memberships")
    rates = fit_rates(members, [targets[d] for d in domains.names])
    kept = with_membership(docs.select("text", F.struct(*docs.columns).alias("_row")), domains)
    times = occurrences(rates, "_row.doc_id")
    # ``times`` stands here once, as it would be computed again for every mention.
    copies = kept.select("_row", F.posexplode(F.array_repeat(F.lit(1), times)).alias("_copy", "_one"))
    return copies.repartition("_row.doc_id", "_copy").select("_row.*")
