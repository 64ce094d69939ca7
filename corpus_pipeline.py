"""Preparing a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the stage before it kept and returns those it
keeps itself; the last returns the pieces of the packed sequences.  Every stage's
result is written as a table, so that a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.jobs import LANGUAGE_WEIGHTS, labelled_languages
from saleslake.llm.mixing import mix_documents
from saleslake.llm.near_duplicates import without_near_duplicates
from saleslake.llm.packing import pack
from saleslake.llm.personal_data import mask_personal_data
from saleslake.llm.quality import score_quality
from saleslake.llm.tables import documents, stored
from saleslake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5 for quality."""
    scores = score_quality(docs, read_table(spark, sf_dir, "labels"))
    bad = scores.where(F.col("score") < 0.5).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose shingle sets overlap by 80 percent or more."""
    return without_near_duplicates(docs, percent=80)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that each language has its share of the tokens."""
    return mix_documents(docs, labelled_languages(docs, read_table(spark, sf_dir, "labels")), LANGUAGE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_people),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
