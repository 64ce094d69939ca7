"""One job per operator, each over its whole table below a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import near_duplicates as near
from saleslake.llm import similar_vectors as vectors
from saleslake.llm.fingerprints import edit_resistance
from saleslake.llm.main_text import extract_main_text
from saleslake.llm.mixing import SAMPLE_ROWS, mixing_rates
from saleslake.llm.packing import pack
from saleslake.llm.personal_data import BASE_KINDS, find_personal_data, span_list
from saleslake.llm.phrases import collocations
from saleslake.llm.quality import score_quality
from saleslake.llm.repeated_passages import remove_repeated_passages
from saleslake.llm.tables import documents
from saleslake.llm.toxicity import score_toxicity
from saleslake.llm.url_filter import judge_urls, path_of
from saleslake.sources.tables import read_table

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's near-duplicate group at similarity 0.85, and whether it is the one to keep."""
    return near.near_duplicates(documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's word counts and the digest of what is left without repeated passages."""
    kept = remove_repeated_passages(documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's number of links at cosine 0.9 and its group."""
    return vectors.similar_vectors(read_table(spark, root, "embeddings"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = pack(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Each document's personal data: counts of the main kinds, and all spans."""
    found = find_personal_data(documents(spark, root))
    spans = F.col("personal_data")
    kinds = [kind.name for kind in BASE_KINDS]
    count = lambda name: F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("long")
    return found.select(
        "doc_id",
        *(count(name).alias(f"n_{name}") for name in kinds),
        F.sha2(span_list(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and how far it survives an edit of the last third."""
    return edit_resistance(documents(spark, root)).select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score, learnt from two thirds of the labels.

    A third of the documents, by a hash of the id, is held out to judge the scores.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(documents(spark, root), read_table(spark, root, "labels"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being junk and of being toxic, and the verdict on toxicity.

    Junk comes first in the chain: strings of symbols and repeated words can
    resemble abuse, and the second classifier learns to discount them.
    """
    labels = read_table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    scores = score_toxicity(documents(spark, root), labels, ("junk", "toxic"))
    return scores.select(
        "doc_id",
        F.col("junk").alias("junk_probability"),
        F.col("toxic").alias("toxic_probability"),
        (F.col("toxic") >= 0.5).alias("toxic"),
    )


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and language of the reviewed documents, at most ``SAMPLE_ROWS`` of them."""
    reviewed = labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    # No more than SAMPLE_ROWS ids, so every task can hold them.
    return docs.join(F.broadcast(reviewed), "doc_id").select("text", F.col("lang").alias("domain"))


def language_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document occurs in a mixture with set shares of four languages.

    The language is judged by the text, as the corpus's own column is a claim of
    its sources; it is learnt from the documents that reviewers have labelled.
    """
    docs = documents(spark, root)
    return mixing_rates(docs, labelled_languages(docs, read_table(spark, root, "labels")), LANGUAGE_WEIGHTS)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its form.

    A page's address ends in the id of the document taken from it.  Addresses of
    documents that reviewers found bad or toxic are what the trees learn to block.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("blocked")
    )
    doc_id = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})(?:[/.]|$)", 1)
    labelled = pages.withColumn("doc_id", doc_id.try_cast("long"))
    return judge_urls(pages, labelled.join(labels, "doc_id").select("url", "blocked"), URL_RULES)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's main text, without menus, adverts and the like, and its length."""
    texts = extract_main_text(read_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together most."""
    return collocations(documents(spark, root))
