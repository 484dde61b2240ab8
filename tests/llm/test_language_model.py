from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from atrium.llm import language_model as L
from atrium.llm.gram_trie import STEPS
from compare import data_dir


def test_packed_numbers_come_back():
    rng = np.random.default_rng(4)
    for top, n in ((1 << 62, 500), (300, 200), (5, 3), (1 << 20, 1), (10, 0)):
        values = rng.integers(0, top, n).astype(np.uint64)
        assert L.unpacked(L.packed(values, "<u8"), "<u8").tolist() == values.tolist()


def scores(train, texts):
    """Discounted, interpolated trigram scores by plain counting."""
    grams = [Counter() for _ in range(3)]
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    for text in train:
        w = tokens(text)
        for i in range(len(w)):
            grams[0][w[i]] += 1
            grams[1][(w[i - 1] if i else None, w[i])] += 1
            if i:
                grams[2][(w[i - 2] if i > 1 else None, w[i - 1], w[i])] += 1
    total, size = sum(grams[0].values()), len(grams[0])
    below = [Counter(), Counter()]
    for m in (1, 2):
        for g, n in grams[m].items():
            below[m - 1][g[0] if m == 1 else g[:2]] += n - 0.75
    out = []
    for text in texts:
        w, base, score = tokens(text), 0.0, 0.0
        for i in range(len(w)):
            p = (grams[0][w[i]] + 0.5) / (total + 0.5 * (size + 1))
            base += math.log10(p)
            contexts = [w[i - 1] if i else None] + ([(w[i - 2] if i > 1 else None, w[i - 1])] if i else [])
            for m, context in enumerate(contexts, 1):
                if n := grams[m - 1].get(context):
                    own = grams[m].get((context, w[i]) if m == 1 else (*context, w[i]), 0)
                    p = max(own - 0.75, 0) / n + max(1e-9, 1 - below[m - 1][context] / n) * p
            score += math.log10(p)
        out.append((len(w), sum(grams[0][x] > 0 for x in w), base, score))
    return out


def test_query_matches_plain_counting_and_beats_the_base(spark):
    folder = data_dir("sf0.01")
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    held_out = [zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in docs]
    wanted = scores([t for (_, t), h in zip(docs, held_out) if not h], [t for _, t in docs])
    rows = sorted(L.document_likelihood(spark, folder).collect())
    assert [(r.doc_id, r.held_out, r.n_tokens, r.n_known) for r in rows] == [
        (i, h, *w[:2]) for (i, _), h, w in zip(docs, held_out, wanted)]
    assert [r.base_score for r in rows] == pytest.approx([w[2] for w in wanted])
    # A token's probability comes from two rounds of quantised ones, each at most half a step off.
    assert all(abs(r.score - w[3]) <= r.n_tokens * math.log10(2) / STEPS for r, w in zip(rows, wanted))
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_a_phrase_seen_once_counts(spark):
    rows = [(1, "a rare phrase of some words", True), (2, "other words", True), (3, "a rare phrase of some words", False),
            (4, "words some of phrase rare a", False)]
    found = L.text_scores(spark.createDataFrame(rows, "id bigint, text string, learn boolean"), "id", "learn").collect()
    score = {r.id: r.score for r in found}
    wanted = scores([t for _, t, learn in rows if learn], [t for _, t, _ in rows])
    assert [score[i] for i in (1, 2, 3, 4)] == pytest.approx([w[3] for w in wanted], rel=1e-3)
    assert score[3] == score[1] > score[4] + 2


def test_slices_and_ranges_make_no_difference(spark, monkeypatch):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").withColumn("learn", F.col("doc_id") % 3 > 0)
    whole = sorted(L.text_scores(docs, "doc_id", "learn").collect())
    monkeypatch.setattr(L, "TEXT_SLICE", 40_000)
    monkeypatch.setattr(L, "RANGE_BYTES", 10_000)
    for a, b in zip(whole, sorted(L.text_scores(docs, "doc_id", "learn").collect()), strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:])


def test_odd_rows_and_empty_training(spark, odd_documents, no_documents):
    learnt, unlearnt = (odd_documents.withColumn("learn", F.lit(x)) for x in (True, False))
    assert L.text_scores(learnt, "doc_id", "learn").filter("score <= 0").count() == odd_documents.count()
    found = L.text_scores(unlearnt, "doc_id", "learn").collect()
    assert len(found) == odd_documents.count() and all(r.n_known == r.train_tokens == 0 for r in found)
    assert L.text_scores(no_documents.withColumn("learn", F.lit(True)), "doc_id", "learn").count() == 0


def test_many_small_lists_are_packed_together():
    rng = np.random.default_rng(5)
    values, cuts = rng.integers(0, 1 << 40, 1000).astype(np.uint64), np.unique(np.append(rng.integers(0, 1000, 300), [0, 1000]))
    for kind in ("<u8", "<u2"):
        rows = L.packed_rows(values.astype(kind), kind, cuts)
        found, at = L.unpacked_rows(rows.slice(7), kind)
        assert found.tolist() == values.astype(kind)[cuts[7]:].tolist() and at.tolist() == (cuts[7:] - cuts[7]).tolist()
    assert L.summed(L.steps(values, cuts[:-1]), np.diff(cuts)).tolist() == values.tolist()


def test_an_exchanged_triple_takes_few_bytes(spark):
    texts = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("text").toArrow().column("text").combine_chunks()
    hashes, uses = np.unique((found := L.Slice(texts)).words[found.word], return_counts=True)
    often = np.flatnonzero(uses * L.RANKED >= uses.sum())
    order = np.argsort(-uses[often], kind="stable")
    ranked = np.stack([hashes[often], np.argsort(order).astype(np.uint64)])
    texts = L.Slice(texts, ranked)
    grams = L.Grams(texts, 50, np.zeros(0, np.uint64))
    blocks = grams.blocks(0, texts, np.ones(len(texts.word), bool))
    assert blocks.column("third").nbytes < 3 * len(grams.third)
