"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes a session, the rows that the stage before it kept and the folder of the source
tables, and returns the rows to go on with.  Between stages the rows are written as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from atrium.llm.exact_dedup import drop_exact_duplicates
from atrium.llm.mixing import mix_sources
from atrium.llm.near_duplicates import drop_near_duplicates
from atrium.llm.packing import pack
from atrium.llm.quality import drop_low_quality
from atrium.llm.staging import read_documents, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, learnt from the labelled ones, doesn't take for junk.

    On held-out labels a bound of 0.7 rejects no more bad documents than 0.5, but loses a good one.
    """
    return drop_low_quality(docs, read_documents(spark, sf_dir, "labels"), threshold=0.5)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word grams are 80 % alike."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target shares of words."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, laid out in sequences of 2048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_of_equal_texts),
    ("near-duplicate join", keep_one_of_similar_texts),
    ("source mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
