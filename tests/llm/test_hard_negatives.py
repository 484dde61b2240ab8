from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from atrium.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def expected(rows, is_anchor, k=5):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in filter(is_anchor, whole):
        scores = sorted((-sum(x * y for x, y in zip(whole[a][1], v)), i) for i, (_, v) in whole.items() if i != a)
        for p, i in [s for s in scores if whole[s[1]][0] == whole[a][0]][:k]:
            near = [s for s in scores if whole[s[1]][0] != whole[a][0] and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(near[:k], 1)]
    return sorted(out)


def found(spark, rows, is_anchor, **options):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("own"))
    return sorted(map(tuple, H.hard_negatives(table, table.filter(is_anchor), **options).collect()))


@pytest.mark.parametrize("leaf_rows, spread", [(12, 0.0), (12, 1.0), (5000, 0.3)])
def test_matches_brute_force(spark, leaf_rows, spread):
    # Made-up vectors around a few centres, of like or unlike lengths, with ties and odd values.
    rng = np.random.default_rng(7)
    group = rng.integers(0, 8, 900)
    vectors = rng.normal(size=(8, 6))[group] + rng.normal(scale=0.2, size=(900, 6))
    vectors *= np.exp(spread * rng.normal(size=(900, 1)))
    rows = [(i, v.tolist(), int((g + (i % 3 == 0)) % 4)) for i, (v, g) in enumerate(zip(vectors, group))]
    rows += [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")], 1), (903, [0.0] * 6, 2), (904, [], 2), (905, [1.0], None),
             (906, [2.0, -1.0], 3)] + [(910 + i, rows[0][1], i % 4) for i in range(40)]
    got = found(spark, rows, "vec_id % 9 = 0", leaf_rows=leaf_rows)
    assert got == expected(rows, lambda i: i % 9 == 0) and len(got) > 500


def test_few_rows_repeated_ids_and_large_values(spark):
    assert found(spark, [], "true") == []
    rows = [(1, [3e5, 1e4], 0), (2, [3e5, 1e4 + 0.01], 0), (3, [2.9e5, 1e4], 1), (None, [3e5, 1e4], 1)]
    assert found(spark, rows + rows, "true") == expected(rows, lambda i: True)


def test_siblings_are_passed_over(spark):
    # Made-up vectors in two far groups: a narrow ring around a row of one group reaches no leaf of the other.
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(scale=0.01, size=4) + (1, 0, 0, 0) if i % 2 else rng.normal(scale=0.01, size=4) - (1, 0, 0, 0)).tolist(), 0)
            for i in range(400)]
    table = spark.createDataFrame(rows, SCHEMA).select(F.col("vec_id").alias("id"), "label", H.scaled(F.col("embedding"), 256).alias("v"))
    tree = H.plan_tree(table, 20)
    placed = {r.id: r.leaf for r in H.sort_into(tree, table, 20).collect()}
    anchor = np.array([math.floor(256 * x) for x in rows[1][1]], float)
    reached = set(tree.reached(anchor, 60000, 70000))
    assert reached and not reached & {leaf for i, leaf in placed.items() if i % 2 == 0}
