"""Least squares, the exact split, scores and the distributed ordering helpers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from atrium.operators import ordering, regression

FEATURES = "id bigint, population bigint, visitors_count bigint"


def test_fit_slope_in_expected_band(spark):
    rows = [(i, p, v) for i, (p, v) in enumerate(zip(range(100000, 600000, 100000),
                                                     [10000, 19000, 31000, 42000, 48000]))]
    fit = regression.fit_ols(spark.createDataFrame(rows, FEATURES)).first()
    assert 0.05 < fit["slope"] < 0.15
    assert math.isclose(fit["slope"], 0.099, rel_tol=1e-9)
    assert math.isclose(fit["intercept"], 300.0, abs_tol=1e-6)


def test_no_model_below_two_rows(spark):
    assert regression.fit_ols(spark.createDataFrame([], FEATURES)).count() == 0
    assert regression.fit_ols(spark.createDataFrame([(1, 5, 6)], FEATURES)).count() == 0


def test_constant_x_gives_flat_fit(spark):
    fit = regression.fit_ols(spark.createDataFrame([(1, 5, 10), (2, 5, 20), (3, 5, 60)], FEATURES)).first()
    assert fit["slope"] == 0.0 and math.isclose(fit["intercept"], 30.0)
    by = regression.fit_ols_by(spark.createDataFrame([(1, 5, 10), (2, 5, 20)], FEATURES), []).first()
    assert by["r2"] == 0.0


def test_split_is_exact_and_stable(spark):
    rows = [(i * 7 + 3, i, i * 2) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, FEATURES)
    a = {r["id"]: r["is_test"] for r in regression.train_test_split(df).collect()}
    b = {r["id"]: r["is_test"] for r in regression.train_test_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    assert sum(a.values()) == 200
    small = spark.createDataFrame(rows[:15], FEATURES)
    assert sum(r["is_test"] for r in regression.train_test_split(small).collect()) == 3


def test_metrics_against_brute_force(spark):
    rows = [(1, 10, 5), (2, 20, 30), (3, 30, 20), (4, 40, 70)]
    df = spark.createDataFrame(rows, FEATURES)
    model = regression.read_model(regression.fit_ols(df))
    pred = regression.predict(df, model)
    m = regression.regression_metrics(pred).first()
    p = [max(0.0, model.slope * x + model.intercept) for _, x, _ in rows]
    y = [v for _, _, v in rows]
    mean = sum(y) / len(y)
    sse = sum((a - b) ** 2 for a, b in zip(y, p))
    sst = sum((a - mean) ** 2 for a in y)
    assert math.isclose(m["r2"], 1 - sse / sst)
    assert math.isclose(m["mae"], sum(abs(a - b) for a, b in zip(y, p)) / 4)
    assert math.isclose(m["rmse"], math.sqrt(sse / 4))


def test_holdout_degenerate_test_set(spark):
    rows = [(i, i * 10, i * 3) for i in range(1, 6)]
    result, model, _ = regression.holdout_score(spark.createDataFrame(rows, FEATURES))
    r = result.first()
    assert (r["n_train"], r["n_test"]) == (4, 1)
    assert r["r2"] is None and r["grade"] == "CATASTROPHIC :("


def test_position_matches_sorted_order(spark):
    rows = [(i, (i * 37) % 11, 0) for i in range(200)]
    df = spark.createDataFrame(rows, FEATURES).repartition(5)
    got = {r["id"]: r["position"] for r in ordering.with_position(df, ["population", "id"]).collect()}
    expected = {row[0]: k + 1 for k, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_top_k_matches_brute_force(spark):
    rows = [(i, i % 3, (i * 7919) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, g int, v bigint")
    top = ordering.top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 4, tie_key="id")
    got = sorted((r["g"], r["rank"], r["id"]) for r in top.collect())
    expected = []
    for g in range(3):
        members = sorted([r for r in rows if r[1] == g], key=lambda r: (-r[2], r[0]))[:4]
        expected += [(g, k + 1, r[0]) for k, r in enumerate(members)]
    assert got == sorted(expected)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "x double")
    q = ordering.exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.9])
    expected = {0.25: 2.0, 0.5: 3.0, 0.75: 4.0, 0.9: 7.6}
    assert all(math.isclose(q[k], v) for k, v in expected.items())
