"""Reports over museums and pages on hand-made rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from atrium.operators import directory, regression, reporting
from atrium.sources.tables import CITIES, MUSEUMS, RAW_ROWS, nullable


def test_leave_group_out_matches_separate_fits(spark):
    # Made-up features; one country holds nearly all of the spread, and the others' populations are all equal.
    rng = np.random.default_rng(1)
    rows = [("big", int(p), int(v)) for p, v in rng.integers(0, 10 ** 10, (200, 2))]
    rows += [("a", 1_000_003, v) for v in (5, 9, 10)] + [("b", 1_000_003, v) for v in (7, 7)] + [("one", 1_000_003, 4)]
    features = spark.createDataFrame(rows, "country string, population bigint, visitors_count bigint")
    got = {r["country"]: r for r in regression.leave_group_out_score(features, "country").collect()}
    for country in ("big", "a", "b", "one"):
        train = np.array([r[1:] for r in rows if r[0] != country], float)
        test = np.array([r[1:] for r in rows if r[0] == country], float)
        slope, intercept = (0.0, train[:, 1].mean()) if country == "big" else np.polyfit(*train.T, 1)
        error = test[:, 1] - slope * test[:, 0] - intercept
        r = got[country]
        assert (r.n_train, r.n_test) == (len(train), len(test))
        assert [r.slope, r.intercept, r.mae] == pytest.approx([slope, intercept, np.abs(error).mean()], rel=1e-7)
        spread = ((test[:, 1] - test[:, 1].mean()) ** 2).sum()
        expected = None if len(test) < 2 else 0.0 if spread == 0 else pytest.approx(1 - (error ** 2).sum() / spread, rel=1e-6)
        assert r.r2 == expected
    alone = regression.leave_group_out_score(features.filter("country = 'a'"), "country").collect()
    assert [tuple(r) for r in alone] == [("a", 0, 3, None, None, None, None)]
    assert regression.leave_group_out_score(features.limit(0), "country").count() == 0


def test_museum_city_year_history(spark):
    cities = spark.createDataFrame([(1, "", "X", 5)], nullable(CITIES))
    museums = spark.createDataFrame([(3, "m", 30, 2024, 1), (2, "m", 0, 2024, 1), (4, "m", 7, 2030, 1), (5, "m", 6, 2019, 1), (6, "m", 5, 2022, 9)],
                                    nullable(MUSEUMS))
    got = {tuple(r) for r in reporting.museum_city_year_history(museums, cities).selectExpr("* except (other_years)", "to_json(other_years)").collect()}
    assert got == {(1, "m", "", "X", None, None, 0, '[{"visitors_year":2019,"visitors_count":6},{"visitors_year":2030,"visitors_count":7}]'),
                   (9, "m", None, None, 5, None, None, "[]")}


def test_master_list_merges_spellings(spark):
    header = ["Name", "City", "Country", "Visitors in 2024"]
    rows = [(1, 0, 0, ["Glass[1]", "Aville ", "X", "2,000,000"], 3), (1, 0, 0, ["Glass[1]", "Aville ", "X", "2,000,000"], 3),
            (1, 0, 1, ["GLASS", "aville", "x", "1,000,000"], 3), (2, 0, 0, [" glass", "AVILLE[2]", "X", "1.3 million"], 3),
            (3, 0, 0, ["Glass", "Aville", "X", "9 million"], 2), (4, 0, 0, ["Glass", "Aville", None, "8 million"], 1),
            (5, 0, 0, ["[7] ", "Aville", "X", "8 million"], 1), (6, 0, 0, ["Boats", "Aville", "X", "1,250,000"], 1),
            (7, 0, 0, ["Glass", "Aville", "X", "7 million (2023)"], 9)]
    raw = spark.createDataFrame([(p, i, r, header, cells, dt.datetime(2024, 1, day)) for p, i, r, cells, day in rows], nullable(RAW_ROWS))
    assert {tuple(r) for r in directory.master_list(raw).collect()} == {
        ("glass", "AVILLE", "X", 1_300_000, 3, 1_000_000, 9_000_000), ("Glass", "Aville", "", 8_000_000, 1, 8_000_000, 8_000_000)}
