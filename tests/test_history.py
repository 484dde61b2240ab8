"""Versions of yearly counts: late batches, any order of updates, and untouched series."""

from __future__ import annotations

import datetime as dt
import os

from atrium.operators.history import AttendanceHistory


def t(day):
    return dt.datetime(2024, 1, day)


# Made-up landed rows: name, city, country, year, landed day, batch, position, count.
ROWS = [("m", "A", "X", 2024, 1, 1, 0, 10), ("m", "A", "X", 2024, 3, 3, 0, 10), ("m", "A", "X", 2024, 5, 5, 0, 20),
        ("m", "A", "X", 2024, 5, 5, 1, 21), ("m", "A", "X", 2024, 7, 7, 0, 10), ("m", "A", "X", 2023, 1, 1, 1, 5),
        ("other", "A", "X", 2024, 1, 1, 2, 8)]
LATE = [("m", "A", "X", 2024, 2, 9, 0, 30), ("m", "A", "X", 2024, 2, 8, 5, 31)]
SCHEMA = "name string, city string, country string, visitors_year int, landed_at timestamp, batch_id bigint, src_order bigint, visitors_count bigint"
SERIES = ("m", "A", "X", 2024)
OTHERS = {("m", "A", "X", 2023, 1, 5, t(1), None), ("other", "A", "X", 2024, 1, 8, t(1), None)}
BEFORE = OTHERS | {(*SERIES, 1, 10, t(1), t(5)), (*SERIES, 2, 21, t(5), t(7)), (*SERIES, 3, 10, t(7), None)}
AFTER = OTHERS | {(*SERIES, 1, 10, t(1), t(2)), (*SERIES, 2, 30, t(2), t(3)), (*SERIES, 3, 10, t(3), t(5)), (*SERIES, 4, 21, t(5), t(7)),
                  (*SERIES, 5, 10, t(7), None)}


def frame(spark, rows):
    return spark.createDataFrame([(*r[:4], t(r[4]), *r[5:]) for r in rows], SCHEMA)


def test_a_late_batch_splits_a_version(spark, workdir):
    kept = AttendanceHistory(spark, os.path.join(workdir, "history"))
    kept.update(frame(spark, ROWS))
    assert {tuple(r) for r in kept.versions().collect()} == BEFORE
    kept.update(frame(spark, LATE))
    assert {tuple(r) for r in kept.versions().collect()} == AFTER
    written = spark.read.parquet(os.path.join(workdir, "history", "versions")).filter("update = 2")
    assert [tuple(r) for r in written.select("name", "visitors_year").distinct().collect()] == [("m", 2024)]


def test_order_and_repeats_change_nothing(spark, workdir):
    kept = AttendanceHistory(spark, os.path.join(workdir, "history"))
    for part in (LATE + ROWS[3:5], ROWS[:4] + ROWS[4:], LATE[:1]):
        kept.update(frame(spark, part))
    assert {tuple(r) for r in kept.versions().collect()} == AFTER
