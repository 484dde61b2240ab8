"""Replaying the lookup service log: sequences, retries, late and repeated rows."""

from __future__ import annotations

import datetime as dt

from atrium.operators.lookups import replay_lookup_attempts

SCHEMA = "request_id bigint, query string, attempt int, requested_at timestamp, logged_at timestamp, " \
         "outcome string, population bigint"


def t(minute):
    return dt.datetime(2024, 1, 1, 0, minute)


def test_replay(spark):
    # Made-up service log.
    rows = [
        (1, "A, X", 1, t(0), t(1), "error", None),
        (2, "A, X", 2, t(2), t(3), "error", None),
        (3, "A, X", 3, t(4), t(5), "error", None),
        (4, "A, X", 4, t(6), t(7), "ok", 100),
        (5, "B, Y", 1, t(0), t(9), "error", None),
        (6, "B, Y", 2, t(1), t(2), "ok", 250),
        (6, "B, Y", 2, t(1), t(2), "ok", 250),
        (7, "C, Z", 1, t(0), t(1), "ok", 10),
        (8, "C, Z", 1, t(30), t(31), "no_result", None),
        (9, "C, Z", 2, t(31), t(32), "no_population", None),
        (10, "D, W", 1, t(0), t(1), "ok", None),
        (11, "E, V", 1, t(0), t(1), "ok", 0),
    ]
    got = {r["query"]: (r["attempts_used"], r["status"], r["population"], r["sequence_start"])
           for r in replay_lookup_attempts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        "A, X": (3, "FETCH_ERROR", None, t(0)),
        "B, Y": (2, "OK", 250, t(0)),
        "C, Z": (2, "NO_DATA_FOR_CITY", None, t(30)),
        "D, W": (1, "NO_DATA_FOR_CITY", None, t(0)),
        "E, V": (1, "NO_DATA_FOR_CITY", None, t(0)),
    }
