from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from atrium.llm import repeats as R
from compare import data_dir


def expected(rows, length=200):
    """(id, text) rows to (id, bytes, removed, runs, kept), by counting every string of ``length`` bytes."""
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(hash(d[a:a + length]) for d in data.values() for a in range(len(d) - length + 1))
    out = []
    for i, d in sorted(data.items()):
        kept, runs, end = bytearray(), 0, 0
        starts = [a for a in range(len(d) - length + 1) if count[hash(d[a:a + length])] > 1]
        at = 0
        for a in starts:
            if a > end or not runs:
                kept += d[at:a]
                runs += 1
            at = end = a + length
        kept += d[at:]
        out.append((i, len(d), len(d) - len(kept), runs, bytes(kept)))
    return out


def test_query_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    found = sorted(map(tuple, R.repeat_removal(spark, folder).collect()))
    assert found == [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in expected(rows)]


@pytest.mark.parametrize("frequent", [2, 10_000])
def test_random_texts_match_brute_force(spark, frequent):
    rng = random.Random(8)
    shared = ["".join(rng.choice("abé") for _ in range(n)) for n in (20, 35, 39, 40, 41, 90, 3)] + ["z" * 70, "xy" * 40]
    rows = [(i, "".join(rng.choice(shared) + str(rng.randint(0, 10 ** rng.randint(0, 9))) for _ in range(rng.randint(0, 5))))
            for i in range(120)]
    rows += [(200, "q" * 100), (201, "uv" * 21), (202, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = R.without_repeated_bytes(table, "doc_id", length=40, gram=8, index_bits=16, frequent=frequent)
    assert [(*r[:4], bytes(r[4])) for r in sorted(map(tuple, found.collect()))] == expected(rows, 40)


def test_maximal_repeats_match_brute_force():
    rng = random.Random(2)
    for _ in range(150):
        texts = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 25))).encode() for _ in range(3)]
        whole = [(t, a) for t in range(3) for a in range(len(texts[t]))]
        places = defaultdict(list)
        for t, a in whole:
            for b in range(a + 3, len(texts[t]) + 1):
                places[texts[t][a:b]].append((t, a))
        wanted = set()
        for s, found in places.items():
            sides = [{texts[t][a - 1] if a else (t, a) for t, a in found},
                     {texts[t][a + len(s)] if a + len(s) < len(texts[t]) else (t, a) for t, a in found}]
            if len(found) > 1 and all(len(x) > 1 for x in sides):
                wanted.add((len(s), tuple(found)))
        first = [0, len(texts[0]) + 1, len(texts[0]) + len(texts[1]) + 2]
        order, repeats = R.repeat_tree(texts, 3)
        repeats = list(repeats)
        assert len({p for r in repeats for p in r[3]}) == sum(len(r[3]) for r in repeats)
        got = {(size, tuple(sorted((max(t for t in range(3) if first[t] <= p), p - first[max(t for t in range(3) if first[t] <= p)])
                                   for p in order[low:high + 1].tolist()))) for size, low, high, _ in repeats}
        assert got == wanted


def test_groups_give_all_occurrences(spark):
    rng = random.Random(5)
    part = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    a, b, c = part(50), part(30), part(60)
    texts = [part(20) + a + part(20), part(9) + a + b + part(20), part(30) + a + b + part(7), c, c, part(5) + c[:45] + part(9)]
    texts += [part(12) + rng.choice([a, b, c, a + c]) + part(12) for _ in range(20)] + [a + b] * 3
    data = [t.encode() for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    repeats, copies = R.repeat_groups(table, "id", length=40, gram=8, index_bits=16)
    stretch, size, parent, found = defaultdict(list), {}, {}, defaultdict(set)
    for r in copies.collect():
        stretch[bytes(r.stretch)] += zip(r.ks, r.starts)
    rows = repeats.collect()
    for r in rows:
        size[r.repeat], parent[r.repeat] = r.length, r.parent
    for r in rows:
        up = r.repeat
        while up is not None and r.stretch is not None:
            found[up] |= {(k, start + r.start) for k, start in stretch[bytes(r.stretch)]}
            up = parent[up]
    places = lambda s: {(i, at) for i, d in enumerate(data) for at in range(len(d)) if d.startswith(s, at)}
    assert size.keys() == found.keys()
    for repeat, own in found.items():
        k, at = min(own)
        assert len(own) > 1 and own == places(data[k][at:at + size[repeat]])
    # Every repeated string of 40 bytes lies in a group that occurs exactly where the string does.
    inside = {frozenset((k, at + d) for k, at in own) for repeat, own in found.items() for d in range(size[repeat] - 39)}
    repeated = {frozenset(w) for d in data for at in range(len(d) - 39) if len(w := places(d[at:at + 40])) > 1}
    assert repeated and repeated <= inside


def test_only_differing_stretches_have_their_texts_compared(spark):
    rows = [(1, b"a", b"x" * 50, [1, 2], [0, 0], False), (1, b"a", b"x" * 50, [3], [7], False), (2, b"b", b"y" * 41, [1], [9], False),
            (2, b"c", b"y" * 42, [2], [9], False), (3, b"d", b"z" * 44, [4], [0], True), (4, b"e", b"u" * 45, [4], [60], False)]
    met = spark.createDataFrame(rows, "name bigint, stretch binary, text binary, ks array<bigint>, starts array<int>, periodic boolean")
    whole, differing = R.equal_and_differing(met)
    assert [tuple(r) for r in whole.collect()] == [(b"a", 50, None, b"a", 0, True)]
    assert sorted(bytes(r.stretch) for r in differing.collect()) == [b"b", b"c", b"d"]


def test_short_phrases_in_common_move_no_texts(spark):
    # Made-up texts of random letters: each has 80 bytes in common with the next, but only the last two share 300.
    rng = random.Random(4)
    part = lambda n: "".join(rng.choice("abcdefghijkl") for _ in range(n))
    phrases, long = [part(80) for _ in range(201)], part(300)
    rows = [(i, part(300) + phrases[i] + part(300) + phrases[i + 1] + part(300)) for i in range(200)]
    rows += [(200, part(90) + long), (201, long + part(90))]
    _, copies = R.repeat_groups(spark.createDataFrame(rows, "id bigint, text string"), "id", index_bits=20)
    found = copies.collect()
    assert len(found) < 20 and {k for r in found for k in r.ks} >= {200, 201}


def test_equal_stretches_meet_as_one():
    text = bytes(range(1, 61))
    found = list(R._repeats_among([(b"x", text, 10 ** 12), (b"y", text[5:50] + b"z", 1)], 40))
    assert sorted((size, stretch, start, parent is None) for _, size, parent, stretch, start, _ in found) == [
        (45, b"x", 5, True), (45, b"y", 0, True), (60, b"x", 0, True)]


def test_odd_rows_keep_their_columns(spark, odd_documents, no_documents):
    docs = odd_documents.withColumn("name", F.lit("own")).withColumn("k", F.lit(1))
    cut = R.drop_repeated_bytes(docs, index_bits=16)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts = {r.doc_id: r.text for r in cut.filter("doc_id in (1, 3, 8, 11)").collect()}
    assert texts == {1: "a b  c\td", 3: None, 8: "Größe ŒUVRE \U0001f600 𝔘 \x1c x", 11: ""}
    assert R.drop_repeated_bytes(no_documents, index_bits=16).count() == 0
