from __future__ import annotations

import random
import re
from collections import Counter

from atrium.llm import spelling as S


def is_near(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    if len(short) == len(long):
        return a != b and a[i + 1:] == b[i + 1:]
    return len(long) - len(short) == 1 and short[i:] == long[i + 1:]


def expected(texts, min_length=7, min_count=2, ratio=10):
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.encode().lower().decode()))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: sorted((-n, v) for v, n in words.items() if abs(len(v) - len(w)) < 2 and is_near(v, w)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= ratio * n else None for w, n in words.items()}
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(rows, key=lambda r: r[0])


def found(docs, **options):
    return sorted(map(tuple, S.spelling_variants(docs, **options).collect()), key=lambda r: r[0])


def test_matches_brute_force(spark):
    # Made-up words over few letters, so that many are near.
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(500)], k=80)) for _ in range(60)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert found(docs) == expected(texts)
    assert found(docs, min_length=3, min_count=1, ratio=2) == expected(texts, 3, 1, 2)


def test_edits_at_every_place_ties_and_chains(spark):
    # Made-up words: runs of one letter, chains of ever commoner forms, ties, and words longer than a plain rotation.
    long = "".join(chr(97 + i * i % 26) for i in range(63))
    counts = {"letters": 1000, "leters": 90, "leers": 4, "etters": 3, "lettters": 5, "lettersx": 5, "lexters": 5, "aaaa": 40,
              "aaa": 2, "aaab": 2, "baaa": 2, "été": 30, "ete": 2, "éte": 3, "abcd": 60, "abce": 60, "abcf": 6, "abdc": 2,
              long: 3, long + "a": 30, long + "b": 2, "a" + long + "a": 400, long * 9: 2, "x" + long * 9: 50, "X" * 9000: 1,
              "x" * 9000: 1, "x" * 8999: 30}
    texts = [f"{w}, 1{w}2" if n == 2 else " ".join([w] * n) for w, n in counts.items()] + [None, "", " 12 ", "letters"]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string")
    got = found(docs, min_length=3)
    assert got == expected(texts, 3)
    assert {r[0]: r[2] for r in got}["leers"] == "letters"


def test_odd_documents(spark, odd_documents, no_documents):
    texts = [r.text for r in odd_documents.select("text").collect()]
    assert found(odd_documents, min_length=1, min_count=1) == expected(texts, 1, 1)
    assert found(no_documents) == []
