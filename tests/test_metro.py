"""Metropolitan areas: the cube join finds what plain distances find, also where longitudes wrap or meet."""

from __future__ import annotations

import math
import random

from atrium.operators import metro
from atrium.sources.tables import CITIES, GAZETTEER, MUSEUMS, nullable


def place(i, name, lat, lon, population, code="PPL", country="X"):
    return (i, name, lat, lon, "", "", country, code, "", population, 0, [], None)


def km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_matches_distances_everywhere(spark):
    # Made-up places in dense spots: at a pole, on both sides of the 180th meridian, at the equator and elsewhere.
    rng = random.Random(4)
    spots = [(89.8, 0), (-89.9, 90), (0, 179.9), (65, -179.9), (0, 0), (48, 11)]
    points = {}
    for i in range(420):
        lat, lon = spots[i % 6]
        lon += rng.uniform(-1, 1) * (180 if abs(lat) > 89 else 1)
        points[i] = (max(-90.0, min(90.0, lat + rng.uniform(-0.6, 0.6))), (lon + 180) % 360 - 180)
    gazetteer = spark.createDataFrame([place(i, f"p{i}", *p, i + 1) for i, p in points.items()], nullable(GAZETTEER))
    cities = spark.createDataFrame([(i, f"p{i}", "X", None) for i in points], nullable(CITIES))
    expected = {}
    for i, p in points.items():
        near = [j for j, q in points.items() if j != i and km(p, q) <= 50]
        expected[i] = (len(near), i + 1 + sum(j + 1 for j in near))
    result = metro.metro_area_population(cities, gazetteer)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoop" not in plan
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == expected
    assert sum(n for n, _ in expected.values()) > 2000


def test_centres_neighbours_and_keys(spark):
    gazetteer = spark.createDataFrame([
        place(1, "Aville", 10.0, 10.0, 100), place(2, " AVILLE", 10.0, 11.0, 900, "PPLX"), place(3, "Bville", 10.0, 11.1, 50),
        place(4, "bville ", 10.0, 11.1, 70, "ADM2"), place(5, "Bville", 10.0, 11.1, 40, country="Y"), place(6, "Dville", 10.0, 11.1, 0),
        place(7, "Eville", 10.0, 11.1, None), place(8, "Fville", 10.0, 11.4, 20), place(9, "Fville", 50.0, 11.4, 30, None)], nullable(GAZETTEER))
    cities = spark.createDataFrame([(1, "aville", "X ", 5), (2, "Aville", "x", None), (3, "Gone", "X", 1), (4, "Eville", "X", 1)], nullable(CITIES))
    got = {tuple(r) for r in metro.metro_area_population(cities, gazetteer).collect()}
    assert got == {(1, 2, 990), (2, 2, 990), (3, 0, None), (4, 0, None)}


def test_no_model_below_two_rows(spark):
    cities = spark.createDataFrame([(1, "a", "X", 5)], nullable(CITIES))
    museums = spark.createDataFrame([(1, "m", 5, 2024, 1)], nullable(MUSEUMS))
    areas = spark.createDataFrame([(1, 0, 7)], "id bigint, n_neighbours bigint, metro_population bigint")
    assert metro.compare_predictors(museums, cities, areas).collect() == []
    two = museums.unionAll(museums)
    assert [tuple(r) for r in metro.compare_predictors(two, cities, areas).orderBy("predictor").collect()] == [
        ("city", 2, 0.0, 5.0, 1.0, 0.0), ("metro", 2, 0.0, 5.0, 1.0, 0.0)]
