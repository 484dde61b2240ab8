"""Repair and population fill-in of a stored warehouse, on made-up tables that break every rule."""

from __future__ import annotations

import os

import pytest

from atrium.operators import upkeep
from atrium.operators.warehouse import Warehouse, constraint_audit
from atrium.sources.tables import CITIES, GAZETTEER, MUSEUMS, PLACE_RULES, nullable

CITY_ROWS = [(1, "A", "X", None), (2, "A", "X", 50), (3, "A", "X", 60), (4, "", "X", 7), (5, "B, C", "X", None), (6, "B, C", "Y", 9),
             (9, "D", "X", None)]
FACT_ROWS = [(10, "m", 1, 2024, 3), (11, "m", 2, 2024, 1), (12, "m", 3, 2023, 2), (13, "n", 4, 2024, 4), (14, "n", 5, 2024, 77),
             (15, "m", 6, 2024, 5), (16, "m", 7, 2024, 5)]


@pytest.fixture()
def stored(spark, workdir):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    wh.init({"cities": spark.createDataFrame(CITY_ROWS, nullable(CITIES)), "museums": spark.createDataFrame(FACT_ROWS, nullable(MUSEUMS))})
    return wh


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_repair(spark, stored):
    kept = {(10, "m", 1, 2024, 1, 50), (12, "m", 3, 2023, 1, 50), (13, "n", 4, 2024, 4, 7), (15, "m", 6, 2024, 5, None)}
    assert rows(upkeep.repair(stored)) == kept
    assert rows(stored.table("cities")) == {(1, "A", "X", 50), (4, "", "X", 7), (5, "B, C", "X", None), (6, "B, C", "Y", 9), (9, "D", "X", None)}
    assert rows(stored.table("orphans")) == {(14, "n", 5, 2024, 77)}
    assert rows(stored.table("merged")) == {("cities", 2, 1), ("cities", 3, 1), ("museums", 11, 10), ("museums", 16, 15)}
    audit = constraint_audit(spark, stored.table("cities"), stored.table("museums"))
    assert audit.filter("violating_rows > 0").count() == 0
    assert rows(upkeep.repair(stored)) == kept and stored.table("merged").count() == 0


def test_a_stopped_replacement_leaves_the_old_tables(spark, stored):
    def broken(value):
        raise RuntimeError("stopped")

    bad = stored.table("museums").withColumn("name", spark.udf.register("broken", broken)("name"))
    with pytest.raises(Exception, match="stopped"):
        stored.replace({"cities": stored.table("cities").limit(1), "museums": bad})
    assert rows(stored.table("cities")) == set(CITY_ROWS) and rows(stored.table("museums")) == set(FACT_ROWS)


def test_populations_are_filled_in_once(spark, stored):
    places = [(i, name, 0.0, 0.0, "", "", "X", "PPL", "", n, 0, [], None) for i, (name, n) in enumerate([("a ", 800), ("C", 30), ("B", 20), ("D", 0)])]
    gazetteer, rules = spark.createDataFrame(places, nullable(GAZETTEER)), spark.createDataFrame([], nullable(PLACE_RULES))
    assert rows(upkeep.fill_in_populations(stored, rules, gazetteer)) == {
        (1, "A", "X", 800, "OK"), (5, "B, C", "X", 30, "OK"), (9, "D", "X", None, "NO_DATA_FOR_CITY")}
    found = {1: 800, 5: 30}
    assert sorted(stored.table("cities").collect()) == sorted((i, n, c, found.get(i, p)) for i, n, c, p in CITY_ROWS)
    assert rows(stored.table("museums")) == set(FACT_ROWS)
    assert rows(upkeep.fill_in_populations(stored, rules, gazetteer)) == {(9, "D", "X", None, "NO_DATA_FOR_CITY")}
