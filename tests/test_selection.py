"""Cross-validated model selection against separate least-squares fits per fold."""

from __future__ import annotations

import os

import numpy as np
import pytest

from atrium.operators.selection import select_model, selection_features
from atrium.sources.tables import CITIES, MUSEUMS, nullable

TERMS = {"mean": lambda r: [1], "linear": lambda r: [1, r[0]], "log": lambda r: [1, np.log(r[0])], "quadratic": lambda r: [1, r[0], r[0] ** 2],
         "extended": lambda r: [1, r[0], r[1], r[2]]}


def features(spark, populations, facts):
    cities = spark.createDataFrame([(i, f"c{i}", "X", p) for i, p in populations.items()], nullable(CITIES))
    return selection_features(spark.createDataFrame(facts, nullable(MUSEUMS)), cities)


def test_errors_match_separate_fits(spark, workdir):
    # Made-up cities and counts that follow the logarithm of the population.
    rng = np.random.default_rng(3)
    populations = {i: int(p) for i, p in enumerate(np.exp(rng.uniform(9, 16, 60)))} | {60: None, 61: 0}
    facts = [(i, f"m{rng.integers(4)}", int(2e5 * np.log(populations[c] or 9) + rng.normal(0, 5e4)), int(rng.integers(2022, 2025)), int(c))
             for i, c in enumerate(rng.integers(0, 62, 300))]
    names = {c: len({f[1] for f in facts if f[4] == c}) for c in populations}
    rows = [(populations[c], year, names[c], y, c % 5) for _, _, y, year, c in facts if populations[c]]
    got = {r.candidate: r for r in select_model(features(spark, populations, facts), os.path.join(workdir, "model")).collect()}
    y, fold = np.array([r[3] for r in rows], float), np.array([r[4] for r in rows])
    for name, terms in TERMS.items():
        x = np.array([terms(r) for r in rows], float)
        x /= np.abs(x).max(0)
        error = np.concatenate([y[fold == f] - x[fold == f] @ np.linalg.lstsq(x[fold != f], y[fold != f])[0] for f in range(5)])
        assert got[name].n_rows == len(rows)
        assert [got[name].mae, got[name].rmse, got[name].r2] == pytest.approx(
            [np.abs(error).mean(), np.sqrt((error ** 2).mean()), 1 - (error ** 2).mean() / y.var()], rel=1e-6)
    assert [n for n, r in got.items() if r.chosen] == ["log"]
    model = spark.read.parquet(os.path.join(workdir, "model")).collect()
    at = {"one": 1.0, "log": np.log(1e6)}
    assert sum(r.coefficient * (at[r.term] - r.centre) / r.scale for r in model) == pytest.approx(2e5 * np.log(1e6), rel=0.02)


def test_undetermined_fits(spark):
    # One year only: the year tells nothing apart from the constant.
    facts = [(i, "m", 10 * i, 2024, i) for i in range(10)]
    got = {r.candidate: r for r in select_model(features(spark, {i: 1000 + i for i in range(10)}, facts)).collect()}
    assert got["extended"].rmse is None and not got["extended"].chosen and got["linear"].chosen
    one_fold = select_model(features(spark, {5: 10, 10: 20}, [(1, "m", 5, 2024, 5), (2, "m", 6, 2024, 10)])).collect()
    assert [(r.n_rows, r.mae, r.chosen) for r in one_fold] == [(2, None, False)] * 5
    assert select_model(features(spark, {1: 5}, [])).count() == 0
