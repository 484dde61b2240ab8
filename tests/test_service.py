"""Lookups through a supplied service: tries, waits, errors, and no call made twice."""

from __future__ import annotations

import os
import time

import pytest

from atrium.operators.service import Request, ask, lookup_with_retry

PLACES = [("Paris", "France"), ("Paris", "France"), ("Rome", "Italy"), ("Oslo", "Norway"), ("", "Peru"), (None, "Chad"), ("Lima", None)]


def logging_service(folder, answers):
    """A made-up service that notes each call as a file; the n-th answer of a city is for its n-th call."""
    def service(request):
        name = f"{request.city}-{request.call}-{os.getpid()}-{time.monotonic_ns()}"
        with open(os.path.join(folder, name), "w") as f:
            f.write(request.query)
        answer = answers[request.city][request.call - 1]
        if isinstance(answer, str):
            raise RuntimeError(answer)
        return answer
    return service


def calls(folder):
    return sorted("-".join(n.split("-")[:2]) for n in os.listdir(folder))


def test_statuses_and_single_calls(spark, workdir):
    answers = {"Paris": ["down", "down", 2_100_000], "Rome": [None], "Oslo": ["down"] * 3, "": [0]}
    places = spark.createDataFrame(PLACES, "city string, country string")
    result = lookup_with_retry(places, logging_service(workdir, answers), delay=0, parallel=3)
    expected = {("Paris", "France", 3, "OK", 2_100_000), ("Rome", "Italy", 1, "NO_DATA_FOR_CITY", None),
                ("Oslo", "Norway", 3, "FETCH_ERROR", None), ("", "Peru", 1, "NO_DATA_FOR_CITY", None)}
    assert {tuple(r) for r in result.collect()} == expected and result.count() == 4
    assert calls(workdir) == ["-1", "Oslo-1", "Oslo-2", "Oslo-3", "Paris-1", "Paris-2", "Paris-3", "Rome-1"]
    assert lookup_with_retry(places.limit(0), logging_service(workdir, {})).count() == 0


def test_known_answers_are_not_asked_for_again(spark, workdir):
    places = spark.createDataFrame(PLACES, "city string, country string")
    first, second, known = (os.path.join(workdir, x) for x in ("first", "second", "known"))
    os.mkdir(first), os.mkdir(second)
    answers = {"Paris": [2_100_000], "Rome": [None], "Oslo": ["down"] * 3, "": [None]}
    lookup_with_retry(places.filter("city != 'Rome'"), logging_service(first, answers), delay=0, known=known)
    result = lookup_with_retry(places, logging_service(second, {"Oslo": ["down", 700_000], "Rome": [2_800_000]}), delay=0, known=known)
    assert calls(second) == ["Oslo-1", "Oslo-2", "Rome-1"]
    assert {(r.city, r.calls, r.population) for r in result.collect()} == {
        ("Paris", 1, 2_100_000), ("Oslo", 2, 700_000), ("Rome", 1, 2_800_000), ("", 1, None)}


@pytest.mark.parametrize("answers, waits, expected", [
    (["down"] * 3, 2, (3, "FETCH_ERROR", None)), (["down", 5], 1, (2, "OK", 5)), ([5], 0, (1, "OK", 5)),
    (["down", -1], 1, (2, "NO_DATA_FOR_CITY", None)), ([object(), 7], 1, (2, "OK", 7))])
def test_waits_between_tries_only(monkeypatch, answers, waits, expected):
    slept = []
    monkeypatch.setattr(time, "sleep", slept.append)

    def service(request: Request):
        assert request.query == "Bergen, Norway" and request.details == {"id": 7}
        answer = answers[request.call - 1]
        if answer == "down":
            raise OSError(answer)
        return answer

    assert ask(service, "Bergen", "Norway", {"id": 7}, delay=1.5) == expected
    assert slept == [1.5] * waits
