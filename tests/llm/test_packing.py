from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atrium.llm import packing as P
from compare import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fullest_matches_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(60):
        items, room = rng.integers(1, 30, 9).tolist(), int(rng.integers(0, 90))
        counts = {x: items.count(x) for x in items}
        taken = P.fullest(counts, room)
        best = max(s for n in range(10) for c in itertools.combinations(items, n) if (s := sum(c)) <= room)
        assert sum(k * n for k, n in taken.items()) == best and all(n <= counts[k] for k, n in taken.items())


def whole(pieces, ids_of):
    """Checks that the pieces of each document make up its ids and that sequences have no gaps."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    assert set(by_doc) == set(ids_of)
    for doc, ids in ids_of.items():
        at = 0
        for p in sorted(by_doc[doc], key=lambda p: p["start"]):
            part = np.array(ids[at:at + p["length"]], "<u4").tobytes()
            assert p["start"] == at and p["doc_tokens"] == len(ids) and p["ids_crc32"] == zlib.crc32(part)
            at += p["length"]
        assert at == len(ids)
    lengths = []
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at and length > 0
            at += length
        assert at <= P.CAPACITY
        lengths.append(at)
    return lengths


def test_query_packs_every_token_with_little_padding(spark):
    folder = data_dir("sf0.01")
    tokenizer = Tokenizer.from_file(PATH)
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
           for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    lengths = whole([r.asDict() for r in P.packed_documents(spark, folder).collect()], ids)
    assert sum(n < P.CAPACITY for n in lengths) <= 8


def test_odd_rows(spark, odd_documents, no_documents):
    docs = odd_documents.filter("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("length", F.lit("x"))
    tokenizer = Tokenizer.from_file(PATH)
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    whole([r.asDict() for r in P.pack(docs, PATH).withColumn("ids_crc32", F.crc32("ids")).collect()], ids)
    # Rows without an id and repeated rows are packed too.
    starts = P.pack(odd_documents, PATH).filter("start = 0")
    assert starts.count() == odd_documents.count()
    assert P.pack(no_documents, PATH).count() == 0
