"""Allowing or blocking web addresses by rules and, beyond them, by their form.

Rules name a host, with all its subdomains, and the beginning of a path.  Where
no rule fits, gradient-boosted trees judge how the address is built: lengths,
depth, digits, entropy, parameters, and how often labelled addresses under the
same suffix were bad.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import stored

#: Most labelled addresses that the trees are fitted on.
SAMPLE_ROWS = 20_000
#: Parts of the labelled addresses; the others tell how an address's suffix does while the trees are taught.
FOLDS = 10
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), LETTERS.upper(), LETTERS)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.  A rule is ``host/path``, as in ``example.org/news/``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _features(urls: DataFrame) -> DataFrame:
    """Add the measurements of ``url``, given its ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    characters = F.split(url, "")
    count = lambda c: F.size(F.filter(characters, lambda x: x == c))
    entropy = F.aggregate(
        F.array_distinct(characters), F.lit(0.0), lambda total, c: total - count(c) / n * F.log2(count(c) / n)
    )
    labels = F.split("host", r"\.")
    return urls.withColumns(
        {
            "f_length": F.length(url),
            "f_host_length": F.length("host"),
            "f_labels": F.size(labels),
            "f_depth": F.size(F.split("path", "/")) - 1,
            "f_digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / n,
            "f_hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
            "f_parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
            "f_entropy": entropy,
            "f_secure": url.startswith("https").cast("int"),
        }
    )


def _with_suffix(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``suffix``: the last two labels of the host."""
    return urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).withColumn(
        "suffix", F.substring_index("host", ".", -2)
    )


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Decide for each address whether to allow or to block it.

    ``pages`` needs ``page_id`` and ``url``; ``labelled`` needs ``url`` and
    ``blocked`` (1 or 0), of which at most ``SAMPLE_ROWS`` are learnt from.
    ``rules`` maps each rule to ``allow`` or ``block``.  Returns one row per input
    row: ``page_id, host, path, rule, verdict, blocked_probability``.

    Null addresses and those without ``://`` have an empty host and path, fit no
    rule and are judged by their form.  If the labels do not hold both kinds, an
    address without a rule gets the only kind there is, or is allowed.
    """
    known = labelled.where("blocked IS NOT NULL").select("url", F.col("blocked").cast("double").alias("blocked"))
    fold = F.pmod(F.xxhash64("url"), F.lit(FOLDS))
    known = stored(_with_suffix(known).withColumn("fold", fold), "labelled_urls")
    by_fold = known.groupBy("suffix", "fold").agg(F.sum("blocked").alias("own_bad"), F.count("*").alias("own_n"))
    by_fold = stored(by_fold, "url_suffixes")
    suffixes = by_fold.groupBy("suffix").agg(F.sum("own_bad").alias("bad"), F.sum("own_n").alias("n"))
    # The trees are taught with what the other folds tell of a suffix, so no label is used on itself.
    others = by_fold.join(suffixes, "suffix").select(
        "suffix", "fold", (F.col("bad") - F.col("own_bad")).alias("bad"), (F.col("n") - F.col("own_n")).alias("n")
    )
    mean, low, high = known.agg(F.avg("blocked"), F.min("blocked"), F.max("blocked")).first()

    def share(bad: Column, n: Column) -> Column:
        """Share of bad addresses, with ten imagined ones so that rare suffixes do not stand out."""
        return (F.coalesce(bad, F.lit(0.0)) + 10 * (mean or 0.0)) / (F.coalesce(n, F.lit(0)) + 10)

    judged = _with_suffix(pages.select("page_id", "url")).join(suffixes, "suffix", "left")
    judged = _features(judged.withColumn("f_suffix", share(F.col("bad"), F.col("n"))))
    if low == high:
        probability = F.lit(float(low or 0.0))
    else:
        sample = known.orderBy(F.xxhash64("url"), "blocked").limit(SAMPLE_ROWS).join(others, ["suffix", "fold"], "left")
        sample = _features(sample.withColumn("f_suffix", share(F.col("bad"), F.col("n"))))
        columns = [c for c in sample.columns if c.startswith("f_")]
        assemble = VectorAssembler(inputCols=columns, outputCol="features")
        trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=1)
        fitted = trees.fit(assemble.transform(stored(sample.select("blocked", *columns), "url_features")))
        judged = PipelineModel([assemble, fitted]).transform(judged)
        probability = vector_to_array("probability")[1]
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = judged.select("page_id", "host", "path", rule.alias("rule"), probability.alias("blocked_probability"))
    verdict = reduce(
        lambda found, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(found),
        rules,
        F.when(F.col("blocked_probability") >= 0.5, F.lit("block")).otherwise(F.lit("allow")),
    )
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked_probability")
