from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from atrium.llm import exact_dedup as E
from compare import data_dir


def expected(rows):
    """(doc_id, text) rows to their verdicts, for unique ids."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted((d, min(ids), len(ids), d == min(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for d in ids)


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_groups_match_brute_force_even_when_chunk_hashes_collide(spark, odd_documents, hash_bits):
    docs = odd_documents.filter("doc_id is not null").dropDuplicates(["doc_id"])
    found = E.duplicate_groups(docs, "doc_id", hash_bits=hash_bits).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, found.collect())) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_query_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = sorted(map(tuple, E.exact_duplicates(spark, folder).collect()))
    assert found == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_one_row_of_each_group_stays_with_its_columns(spark, odd_documents, no_documents):
    docs = odd_documents.withColumn("_row", F.lit("own")).withColumn("kept", F.lit(7))
    kept = E.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    # "a b c d " ends in a blank and so differs from "a b c d"; null and "" are one text, " " another.
    assert sorted((r.doc_id, r._row) for r in kept.collect()) == [(i, "own") for i in (1, 3, 5, 6, 8, 9, 10, 11)]
    assert E.drop_exact_duplicates(no_documents).count() == 0
