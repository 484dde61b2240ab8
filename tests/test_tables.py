"""Queries whose exact output is open (new ids, a chosen split, estimates) checked on the shared
tables against brute-force computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from atrium.plans import oracle, queries
from compare import data_dir, diff, duckdb_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_new_cities_match_first_rows(spark, folder):
    got = queries.load_city_dimension(spark, folder)
    assert diff(rows(got.select("name", "country", "population")),
                duckdb_rows(folder, oracle.NEW_CITIES_WITHOUT_IDS_SQL)) == []
    ids = [r["id"] for r in got.collect()]
    existing = {r[0] for r in duckdb_rows(folder, "SELECT id FROM city_dim")}
    assert None not in ids and len(ids) == len(set(ids)) and not set(ids) & existing


def test_new_facts_match_first_rows(spark, folder):
    got = queries.load_museum_facts(spark, folder)
    cols = ["name", "visitors_count", "visitors_year", "city_name", "city_country"]
    assert diff(rows(got.select(*cols)), duckdb_rows(folder, oracle.NEW_FACTS_WITHOUT_IDS_SQL)) == []
    ids = [r["id"] for r in got.collect()]
    existing = {r[0] for r in duckdb_rows(folder, "SELECT id FROM museum_fact")}
    assert len(ids) == len(set(ids)) and not set(ids) & existing


def test_rerun_report(spark, folder):
    runs = {r["run"]: r for r in queries.warehouse_rerun_idempotent(spark, folder).collect()}
    assert runs[2]["cities_added"] == 0 and runs[2]["museums_added"] == 0
    assert (runs[1]["cities_total"], runs[1]["museums_total"]) == (runs[2]["cities_total"], runs[2]["museums_total"])
    report = queries.load_report(spark, folder).first()
    assert runs[1]["cities_added"] == report["cities_added"] and runs[1]["museums_added"] == report["museums_added"]
    assert report["rows_read"] == report["rows_rejected"] + report["museums_added"] + report["rows_not_added"]


def test_train_job_fits_its_training_rows(spark, folder):
    from atrium.operators import regression
    from atrium.plans import jobs
    from atrium.session import new_work_dir

    museums, cities = queries._museums(spark, folder), queries._cities(spark, folder)
    out = new_work_dir(spark, "t-train")
    res = jobs.train_model_job(museums, cities, out)
    r = res.result.first()
    split = {x["id"]: x["is_test"] for x in spark.read.parquet(res.split_path).collect()}
    feats = {x["id"]: (x["population"], x["visitors_count"]) for x in regression.model_features(museums, cities).collect()}
    assert r["n_rows"] == len(feats) and r["n_test"] == math.ceil(len(feats) * 2 / 10)
    train = np.array([feats[i] for i, t in split.items() if not t], dtype=float)
    test = np.array([feats[i] for i, t in split.items() if t], dtype=float)
    slope, intercept = np.polyfit(train[:, 0], train[:, 1], 1)
    assert math.isclose(r["slope"], slope, rel_tol=1e-6) and math.isclose(r["intercept"], intercept, rel_tol=1e-6,
                                                                           abs_tol=1e-3)
    pred = r["slope"] * test[:, 0] + r["intercept"]
    r2 = 1 - ((test[:, 1] - pred) ** 2).sum() / ((test[:, 1] - test[:, 1].mean()) ** 2).sum()
    assert math.isclose(r["r2"], r2, rel_tol=1e-6)
    saved = spark.read.parquet(res.model_path).first()
    assert (saved["slope"], saved["intercept"], saved["n_train"]) == (r["slope"], r["intercept"], r["n_train"])


def test_evaluate_job_metrics_agree_with_model(spark, folder):
    got = queries.evaluate_model_job(spark, folder).first()
    feats = np.array(duckdb_rows(folder, oracle.MODEL_FEATURES_SQL), dtype=float)
    pred = np.maximum(0.0, got["slope"] * feats[:, 1] + got["intercept"])
    err = feats[:, 2] - pred
    assert got["n_rows"] == len(feats)
    assert math.isclose(got["mse"], (err ** 2).mean(), rel_tol=1e-6)
    assert math.isclose(got["mae"], np.abs(err).mean(), rel_tol=1e-6)
    sst = ((feats[:, 2] - feats[:, 2].mean()) ** 2).sum()
    assert math.isclose(got["r2"], 1 - (err ** 2).sum() / sst, rel_tol=1e-6)


def test_model_store_round_trip(spark, folder):
    assert rows(queries.model_store(spark, folder)) == rows(queries.fit_ols(spark, folder))


def test_approximations_within_bounds(spark, folder):
    exact = duckdb_rows(folder, f"""
        SELECT count(DISTINCT (lower(c), lower(k))) FROM (
          SELECT regexp_replace(regexp_replace(cells[cp + 1], '\\[\\p{{Nd}}+\\]', '', 'g'),
                                '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS c,
                 regexp_replace(cells[kp + 1], '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS k
          FROM ({oracle._layout_sql()}) WHERE cp IS NOT NULL) WHERE c IS NOT NULL AND k IS NOT NULL""")[0][0]
    est = queries.approx_distinct_place_keys(spark, folder).first()["estimate"]
    assert abs(est - exact) <= 0.05 * exact
    counts = sorted(r[0] for r in duckdb_rows(folder, "SELECT visitors_count FROM museum_fact "
                                                      "WHERE visitors_count IS NOT NULL"))
    n = len(counts)
    for r in queries.approx_visitor_quantiles(spark, folder).collect():
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(counts) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
