from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from atrium.llm import passages as P
from compare import data_dir


def expected(rows, window=20):
    """(id, text) rows to (id, words, removed words, kept text), by looking up every window."""
    seen, out = set(), []
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if key in seen:
                keep[at:at + window] = [False] * window
            seen.add(key)
        kept = [w for w, k in zip(words, keep) if k]
        out.append((i, len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return out


def test_query_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    found = sorted(map(tuple, P.passage_dedup(spark, folder).collect()))
    assert found == [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in expected(rows)]


@pytest.mark.parametrize("index_bits", [8, 20])
def test_random_texts_match_brute_force_also_with_a_full_index(spark, index_bits):
    rng = random.Random(4)
    shared = [" ".join(rng.choice("ab") + str(rng.randint(0, 3)) for _ in range(n)) for n in (6, 7, 9, 30, 5)]
    rows = [(i, " ".join(rng.choice(shared) for _ in range(rng.randint(0, 9)))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = P.without_repeats(table, "doc_id", window=8, index_bits=index_bits)
    assert sorted(map(tuple, found.collect())) == expected(rows, 8)


def test_odd_rows_keep_their_columns(spark, odd_documents, no_documents):
    docs = odd_documents.withColumn("h", F.lit("own")).withColumn("starts", F.lit(1))
    cut = P.drop_repeated_passages(docs, index_bits=16)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts, given = ({r.doc_id: r.text for r in d.filter("doc_id < 10").collect()} for d in (cut, docs))
    # Document 7 repeats document 6 word for word; the rest has no passage of twenty words in common.
    assert texts.pop(7) == "" and given.pop(7) and texts[6] == given[6] and texts[1] == given[1]
    assert P.drop_repeated_passages(no_documents, index_bits=16).count() == 0
