from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from atrium.llm import mixing as M
from compare import data_dir


def targets_by_rounds(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share by weight, stop full sources, share the rest again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = {}, share * sum(sizes.values())
    while True:
        left, open_ = total - sum(full.values()), [s for s in order if s not in full]
        level = {s: left * w[s] / sum(w[x] for x in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if level[s] > most * sizes[s]}
        if not over:
            return full | level
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 20, None: 5}, {"z": 0, "é": 7, "\U0001f600": 900, "": 3},
                                   {"a": 5}, {None: 0}, {f"s{i}": i * i for i in range(30)}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r.source: r.target for r in M.source_targets(rows).collect()}
    assert found == pytest.approx(targets_by_rounds(sizes))


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    folder = data_dir("sf0.01")
    rows = M.source_mix(spark, folder).collect()
    assert sorted(rows) == sorted(M.source_mix(spark, folder).collect())
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len((docs[r.doc_id].text or "").encode().split()) and 0 <= r.taken <= 2 * r.size
        source = docs[r.doc_id].source
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    assert len(rows) == len(docs) and target == pytest.approx(targets_by_rounds(sizes))
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] for s in target)


def test_rows_are_repeated_whole(spark, odd_documents, no_documents):
    docs = odd_documents.withColumn("copies", F.lit(1)).withColumn("target", F.lit("t"))
    mixed = M.mix_sources(docs)
    assert mixed.columns == docs.columns
    given = Counter(map(tuple, docs.collect()))
    assert all(0 < n <= 2 * given[row] for row, n in Counter(map(tuple, mixed.collect())).items())
    assert M.mix_sources(no_documents).count() == 0
