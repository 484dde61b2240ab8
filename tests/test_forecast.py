"""Forecasts from earlier years only, and changes between fetches of a page, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from atrium.operators.directory import listing_changes
from atrium.operators.forecast import forecast_attendance
from atrium.sources.tables import MUSEUMS, nullable


def test_steady_museums_are_forecast_better_than_by_their_last_count(spark, workdir):
    rng = random.Random(5)
    facts = [(10 * i + y, f"m{i}", max(0, int(rng.gauss(1000 * (1 + i % 9), 300))), 2020 + y, i % 7) for i in range(1000) for y in range(5)]
    path = os.path.join(workdir, "model")
    got = forecast_attendance(spark.createDataFrame(facts, nullable(MUSEUMS)), path).collect()
    assert len(got) == 2000 and all(r.forecast >= 0 for r in got)
    last = [r for r in got if r.target_year == 2024]
    error = sum(abs(r.forecast - r.actual) for r in last) / 1000
    assert error < 0.95 * sum(abs(r.previous_count - r.actual) for r in last) / 1000
    model = {r.target_year: r for r in spark.read.parquet(path).collect()}
    assert abs(model[2024].forecast_mae - error) < 1e-6 and model[2025].forecast_mae is None
    changed = [(i, n, c if y < 2024 else 7 * c + 1, y, p) for i, n, c, y, p in facts] + [(10 ** 6, "m1", 5, 2031, 1)]
    again = forecast_attendance(spark.createDataFrame(changed, nullable(MUSEUMS))).filter("target_year = 2024").collect()
    assert {(r.city_id, r.name): r.forecast for r in again} == {(r.city_id, r.name): r.forecast for r in last}


def test_few_years(spark):
    facts = [(1, "a", 10, 2023, 1), (2, "a", 99, 2023, 1), (3, "b", 5, 2024, 1), (4, "c", 7, 2026, 1), (5, "a", 20, 2021, 1)]
    got = {tuple(r) for r in forecast_attendance(spark.createDataFrame(facts, nullable(MUSEUMS))).collect()}
    assert got == {(1, "a", 2024, 10, 15.0, None), (1, "a", 2025, 10, 15.0, None), (1, "b", 2025, 5, 5.0, None)}
    assert forecast_attendance(spark.createDataFrame([], nullable(MUSEUMS))).count() == 0


def test_changes_between_fetches(spark):
    def page(*rows):
        return "<table><tr><th>Name<th>City<th>Country<th>Visitors in 2024</tr>" + "".join(
            f"<tr><td>{n}<td>A<td>X<td>{c}</tr>" for n, c in rows) + "</table>"

    fetches = [(1, 7, 1, page(("Glass", 10), ("Boats", 20), ("Coins", 30))), (5, 7, 2, "<p>moved</p>"),
               (4, 7, 3, page(("GLASS[1]", 10), ("Boats", 25), ("boats", 26), ("Dolls", 5))), (3, 7, 4, page(("Glass", 11), ("Boats", 25), ("Dolls", "n/a"))),
               (2, 8, 1, page(("Glass", 1)))]
    pages = spark.createDataFrame([(r, p, dt.datetime(2024, 1, d), h) for r, p, d, h in fetches],
                                  "response_id bigint, page_id bigint, fetched_at timestamp, html string")
    assert {tuple(r) for r in listing_changes(pages).collect()} == {
        (7, 4, 1, "Boats", "A", "X", "changed", 20, 25), (7, 4, 1, "Coins", "A", "X", "removed", 30, None), (7, 4, 1, "Dolls", "A", "X", "added", None, 5),
        (7, 3, 4, "Glass", "A", "X", "changed", 10, 11), (7, 3, 4, "Dolls", "A", "X", "removed", 5, None)}
