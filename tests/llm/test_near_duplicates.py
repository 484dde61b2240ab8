from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from atrium.llm import near_duplicates as N
from compare import data_dir


def expected(rows, n, percent):
    """(id, text) rows to (id, set size, smallest linked id), by comparing all pairs with a common gram."""
    sets, holders, root = {}, {}, {}
    for i, text in sorted(rows):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[a:a + n]) for a in range(max(1, len(words) - n + 1))} if words else set()
        root[i] = i

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, grams in sets.items():
        near = {j for g in grams for j in holders.get(g, ())}
        for g in grams:
            holders.setdefault(g, []).append(i)
        for j in near:
            both = len(grams & sets[j])
            if 100 * both >= percent * (len(grams) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [(i, len(s), top(i)) for i, s in sets.items()]


def test_query_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, N.similar_documents(spark, folder).collect())) == expected(rows, 4, 85)


@pytest.mark.parametrize("block", [5, 128])
def test_large_groups_match_brute_force(spark, block):
    # Copies of a few texts with one to six words changed, so that links reach some copies only by way of others.
    rng = random.Random(6)
    rows = []
    for i in range(240):
        words = [f"w{i % 3}{a}" for a in range(60)]
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(60)] = f"x{rng.randint(0, 3)}"
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = N.near_duplicate_groups(table, "doc_id", n=3, percent=80, block=block)
    wanted = expected(rows, 3, 80)
    assert sorted(map(tuple, found.collect())) == wanted
    assert 3 < len({c for _, _, c in wanted}) < 200


@pytest.mark.parametrize("percent", [40, 80, 85])
def test_parities_keep_similar_pairs_and_few_others(percent):
    rng = np.random.default_rng(5)
    sets = []
    for size in (1, 3, 60, 70, 500, 530, 3000):
        base = rng.integers(0, 1 << 63, size, np.uint64)
        for change in (0, 0.05, 0.1, 0.3, 1):
            new = rng.random(size) < change
            sets.append(np.unique(np.where(new, rng.integers(0, 1 << 63, size, np.uint64), base)[:size - size // 20]))
        sets.append(np.unique(base))
    pairs = np.array([(i, j) for j in range(len(sets)) for i in range(j)])
    both = np.array([len(np.intersect1d(sets[i], sets[j])) for i, j in pairs])
    sizes = np.array([len(s) for s in sets])
    similar = 100 * both >= percent * (sizes[pairs].sum(1) - both)
    kept = N.alike_enough(pairs, [N.parities(s) for s in sets], sizes, percent)
    assert similar.sum() > 20 and kept[similar].all()
    # Pairs whose sizes alone rule them out aren't asked about.
    asked = (100 * sizes[pairs].min(1) >= percent * sizes[pairs].max(1)) & (sizes[pairs].min(1) > 50)
    assert percent < 80 or (asked & (both == 0)).sum() > 20 and not kept[asked & (both == 0)].any()


@pytest.mark.parametrize("percent", [40, 70, 80, 85, 95])
def test_similar_sets_share_a_mark(percent):
    rng = np.random.default_rng(3)
    similar = 0
    for _ in range(20_000):
        size, more = int(rng.integers(1, 50)), int(rng.integers(0, 12))
        less = int(rng.integers(0, min(size, 12)))
        grams = rng.permutation(500)[:size + more].astype(np.uint64)
        if less + more and 100 * (size - less) >= percent * (size + more):
            similar += 1
            a, b = (N.meeting_marks(np.sort(s), percent) for s in (grams[:size], grams[less:]))
            assert len(np.intersect1d(a, b))
    assert similar > 200


def test_texts_with_a_common_phrase_do_not_meet(spark, monkeypatch):
    # Each made-up text has a phrase in common with the one before it and one with the next, but nothing else.
    rows = [(i, " ".join([f"p{i}x{a}" for a in range(5)] + [f"w{i}x{a}" for a in range(60)] + [f"p{i + 1}x{a}" for a in range(5)]))
            for i in range(300)]
    met, whole = {}, N.stage

    def stage(df, label):
        met[label] = whole(df, label)
        return met[label]

    monkeypatch.setattr(N, "stage", stage)
    found = N.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id").collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert met["groups"].count() < 30


def test_links_grow_with_rows(spark, monkeypatch):
    # Near copies of one made-up text: twice as many of them make about twice as many links.
    def links(copies):
        found = []
        monkeypatch.setattr(N, "components", lambda links, whole=N.components: found.append(links.count()) or whole(links))
        rows = [(i, " ".join(f"w{a}" if a != i % 97 else f"x{i}" for a in range(97))) for i in range(copies)]
        groups = N.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id", block=16)
        assert {r.component_id for r in groups.collect()} == {0}
        monkeypatch.undo()
        return sum(found)

    few, many = links(200), links(400)
    assert 199 <= few and many < 2.5 * few


def test_one_row_of_each_group_stays_with_its_columns(spark, odd_documents, no_documents):
    docs = odd_documents.withColumn("k", F.lit("own")).withColumn("size", F.lit(0))
    kept = N.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # Null, empty and blank texts (3, 4, 5 and one without an id) have no words and all stay.
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 8, 10, 11]
    assert N.drop_near_duplicates(no_documents).count() == 0
