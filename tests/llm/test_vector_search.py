from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from atrium.llm import vector_search as V
from compare import data_dir


def expected(rows, is_query, k=10):
    """(id, vector) rows to each query's best others by integer product."""
    whole = {i: [math.floor(1024 * float(x)) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(is_query, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_query_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert sorted(map(tuple, V.embedding_neighbours(spark, folder).collect())) == expected(rows, lambda i: i % 100 == 0)


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_both_prunings_match_brute_force(spark, spread):
    # Made-up vectors near a few directions, of like or very unlike lengths, with ties and odd values.
    rng = np.random.default_rng(5)
    base = rng.normal(size=(6, 8))
    vectors = base[rng.integers(0, 6, 700)] + rng.normal(scale=0.05, size=(700, 8))
    vectors *= np.exp(spread * rng.normal(size=(700, 1)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, None), (701, [1.0, None]), (702, [float("nan")] * 8), (703, [float("inf")] * 8), (704, [0.0] * 8),
             (705, []), (706, [2.0, -1.0])] + [(707 + i, rows[0][1]) for i in range(15)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("score", F.lit("own"))
    found = V.nearest(table.filter("vec_id % 7 = 0"), table, block=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 7 == 0)


def test_few_rows_and_large_values(spark):
    table = spark.createDataFrame([(1, [3e4, 1e4]), (2, [1e4 + 0.001, 5e4]), (None, [1.0, 1.0])], "vec_id bigint, embedding array<double>")
    rows = [(1, [3e4, 1e4]), (2, [1e4 + 0.001, 5e4])]
    assert sorted(map(tuple, V.nearest(table, table).collect())) == expected(rows, lambda i: True)
    assert V.nearest(table.limit(0), table).count() == 0 and V.nearest(table, table.limit(0)).count() == 0
