"""The idempotent two-table load: first row wins, reruns and restarts add nothing twice."""

from __future__ import annotations

import os

import pytest

from atrium.operators import warehouse as W
from atrium.sources.tables import CITIES, MUSEUMS, nullable

LANDED = "batch_id bigint, src_order bigint, name string, city string, country string, visitors_count string, " \
         "visitors_year string, population string, landed_at timestamp"

# Made-up landed rows: batch 2 repeats museums of batch 1 with other counts and populations.
ROWS = [
    (1, 0, "Louvre", "Paris", "France", "2825000", "2024", "2000000.0", None),
    (1, 1, "Orsay", "Paris", "France", "1500000", "2024", "2100000", None),
    (1, 2, "Louvre", "Paris", "France", "2900000", "2024", None, None),
    (1, 3, "", "Paris", "France", "1", "2024", None, None),
    (1, 3, "", "Paris", "France", "1", "2024", None, None),
    (1, 4, "Tate", "London", "United Kingdom", "n/a", "2024", "9000000", None),
    (2, 0, "Louvre", "Paris", "France", "9999999", "2024", "1", None),
    (2, 1, "British Museum", "London", "United Kingdom", "5820000", "2024", "", None),
    (2, 2, "British Museum", "London", "United Kingdom", "5820001", "2023", "9000000", None),
    (2, 3, "Prado", "Madrid", "Spain", "3000000", " 2024 ", None, None),
]
EXISTING_CITIES = [(101, "Madrid", "Spain", 3300000), (102, "Madrid", "Spain", 1)]
EXISTING_MUSEUMS = [(500, "Prado", 2500000, 2024, 102), (501, "Prado", 2400000, 2024, 101)]


def _warehouse(spark, root):
    wh = W.Warehouse(spark, root)
    wh.init({"cities": spark.createDataFrame(EXISTING_CITIES, nullable(CITIES)),
             "museums": spark.createDataFrame(EXISTING_MUSEUMS, nullable(MUSEUMS))})
    return wh


def test_load_first_row_wins(spark, workdir):
    wh = _warehouse(spark, os.path.join(workdir, "wh"))
    landed = spark.createDataFrame(ROWS, LANDED)
    res = wh.load(landed, "run-1")
    assert (res.rows_read, res.rows_rejected, res.cities_added, res.museums_added, res.rows_not_added) == \
        (9, 2, 2, 4, 3)
    cities = {(r["name"], r["country"]): (r["id"], r["population"]) for r in wh.table("cities").collect()}
    assert cities[("Paris", "France")][1] == 2000000
    assert cities[("London", "United Kingdom")][1] is None
    assert wh.table("cities").count() == 4
    facts = {(r["city_id"], r["visitors_year"], r["name"]): r["visitors_count"] for r in wh.table("museums").collect()}
    paris = cities[("Paris", "France")][0]
    london = cities[("London", "United Kingdom")][0]
    assert facts[(paris, 2024, "Louvre")] == 2825000
    assert facts[(london, 2024, "British Museum")] == 5820000
    assert facts[(london, 2023, "British Museum")] == 5820001
    assert facts[(101, 2024, "Prado")] == 2400000
    ids = [r["id"] for r in wh.table("cities").collect()]
    assert len(ids) == len(set(ids))
    fids = [r["id"] for r in wh.table("museums").collect()]
    assert len(fids) == len(set(fids))
    rejected = {(r["batch_id"], r["src_order"]): r["reason"] for r in res.rejected.collect()}
    assert rejected == {(1, 3): "missing_name", (1, 4): "missing_visitors_count"}


def test_rerun_adds_nothing(spark, workdir):
    wh = _warehouse(spark, os.path.join(workdir, "wh"))
    landed = spark.createDataFrame(ROWS, LANDED)
    first = wh.load(landed, "run-1")
    before = (wh.table("cities").count(), wh.table("museums").count())
    second = wh.load(landed, "run-2")
    assert (second.cities_added, second.museums_added) == (0, 0)
    assert (wh.table("cities").count(), wh.table("museums").count()) == before
    assert first.museums_added == 4


def test_restart_after_city_append(spark, workdir):
    landed = spark.createDataFrame(ROWS, LANDED)
    straight = _warehouse(spark, os.path.join(workdir, "a"))
    straight.load(landed, "run")
    stopped = _warehouse(spark, os.path.join(workdir, "b"))
    _, valid, _ = stopped.prepare(landed, "run")
    stopped.load_cities(valid, "run")
    stopped.load(landed, "restart")

    def content(wh):
        cities = {r["id"]: (r["name"], r["country"]) for r in wh.table("cities").collect()}
        facts = sorted((cities.get(r["city_id"]), r["visitors_year"], r["name"], r["visitors_count"])
                       for r in wh.table("museums").collect())
        return sorted(cities.values()), facts

    assert content(straight) == content(stopped)


def test_constraint_audit_counts(spark):
    cities = spark.createDataFrame([(1, "A", "X", 1), (1, "B", "X", 1), (2, "A", "X", None), (3, None, "Y", 5)],
                                   nullable(CITIES))
    museums = spark.createDataFrame([(10, "M", 1, 2024, 1), (10, "M", 2, 2024, 1), (11, "N", 3, 2024, 9),
                                     (12, "N", 3, 2024, 9), (13, None, 1, 2024, 2)], nullable(MUSEUMS))
    got = {(r["table_name"], r["check_name"]): (r["violating_rows"], r["violating_keys"])
           for r in W.constraint_audit(spark, cities, museums).collect()}
    assert got == {("city_dim", "pk"): (2, 1), ("city_dim", "unique"): (2, 1), ("city_dim", "not_null"): (1, 1),
                   ("museum_fact", "pk"): (2, 1), ("museum_fact", "unique"): (4, 2),
                   ("museum_fact", "not_null"): (1, 1), ("museum_fact", "fk"): (2, 1)}


def test_init_keeps_existing_tables(spark, workdir):
    wh = _warehouse(spark, os.path.join(workdir, "wh"))
    assert wh.init() == []
    assert wh.table("cities").count() == 2
    listing = [tuple(r) for r in wh.schema_listing().collect()]
    assert listing[0] == ("cities", 0, "id", "bigint", False)
    assert ("museums", 4, "city_id", "bigint", False) in listing


def test_ids_follow_the_high_water_mark(spark, workdir):
    wh = _warehouse(spark, os.path.join(workdir, "wh"))
    assert wh.highest_id("cities") == 102 and wh.highest_id("museums") == 501
    wh._mark("cities", 5000)  # as if a stopped load had claimed ids up to 5000
    res = wh.load(spark.createDataFrame(ROWS, LANDED), "after-stop")
    new_ids = [r["id"] for r in res.new_cities.collect()]
    assert new_ids and min(new_ids) > 5000
    assert wh.highest_id("cities") == max(new_ids)
    all_ids = [r["id"] for r in wh.table("cities").collect()]
    assert len(all_ids) == len(set(all_ids))


def test_museum_name_conflicts(spark):
    from atrium.operators.reporting import museum_name_conflicts

    facts = spark.createDataFrame([(1, "Louvre", 10, 2024, 7), (2, " louvre ", 11, 2024, 7), (3, "Louvre", 12, 2023, 7),
                                   (4, "Orsay", 13, 2024, 7), (5, "Orsay", 14, 2024, 7)], nullable(MUSEUMS))
    got = [tuple(r) for r in museum_name_conflicts(facts).collect()]
    assert got == [(7, 2024, "louvre", 2, 2, [" louvre ", "Louvre"])]
