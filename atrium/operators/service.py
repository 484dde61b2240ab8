"""Looking up populations through a service that the caller supplies.

The service is a Python function that Spark's tasks call once per try and distinct place.  It may be
slow, limited or unreliable, so the number of calls at once is bounded, failed calls are repeated,
and no error of a single place stops the job.  Answers are written down before anything reads them:
reading a result twice never asks the service twice, and a later run asks only for new places.
"""

from __future__ import annotations

import logging
import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.enrichment import FETCH_ERROR, NO_DATA_FOR_CITY, OK, PLACE_KEY
from atrium.session import new_work_dir, path_exists, ship_package

log = logging.getLogger(__name__)

MAX_CALLS = 3
DELAY_SECONDS = 1.0
PARALLEL_CALLS = 8
ANSWERS = "city string, country string, calls int, status string, population bigint"


@dataclass(frozen=True)
class Request:
    """One call: the place, the text to ask for, which try it is (from 1), and the place's further columns."""

    city: str
    country: str
    query: str
    call: int
    details: dict[str, Any]


# Gives a place's population, or None (or a number not above 0) if the service knows the place but has none.
# Anything it raises counts as a failed call.
Service = Callable[[Request], int | None]


def ask(service: Service, city: str, country: str, details: dict[str, Any], max_calls: int = MAX_CALLS,
        delay: float = DELAY_SECONDS) -> tuple[int, str, int | None]:
    """Ask for one place until there is an answer: (calls made, status, population)."""
    for call in range(1, max_calls + 1):
        try:
            answer = service(Request(city, country, f"{city}, {country}", call, details))
            population = 0 if answer is None else int(answer)
        except Exception as error:  # whatever goes wrong with a place must not stop the others
            log.warning("call %d for %s, %s failed: %s", call, city, country, error)
            if call < max_calls:
                time.sleep(delay)
        else:
            return (call, OK, population) if population > 0 else (call, NO_DATA_FOR_CITY, None)
    return max_calls, FETCH_ERROR, None


def _answers(keys: DataFrame, service: Service, max_calls: int, delay: float, parallel: int) -> DataFrame:
    ship_package(keys.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            found = [ask(service, r.pop("city"), r.pop("country"), r, max_calls, delay) for r in rows]
            calls, status, population = zip(*found) if found else ([], [], [])
            yield pa.record_batch([batch.column("city"), batch.column("country"), pa.array(calls, pa.int32()),
                                   pa.array(status, pa.string()), pa.array(population, pa.int64())],
                                  names=["city", "country", "calls", "status", "population"])

    # A task makes one call at a time, so the number of partitions bounds the calls at once.
    return keys.repartition(parallel).mapInArrow(run, ANSWERS)


def lookup_with_retry(places: DataFrame, service: Service, max_calls: int = MAX_CALLS, delay: float = DELAY_SECONDS,
                      parallel: int = PARALLEL_CALLS, details: tuple[str, ...] = (), known: str | None = None) -> DataFrame:
    """The population of each distinct (city, country) of ``places`` as ``service`` gives it:
    city, country, calls made, status, population (NULL unless the status is ``OK``).

    A failed call is repeated after ``delay`` seconds, ``max_calls`` calls in all; then the status is
    ``FETCH_ERROR``.  "No population" is an answer, ``NO_DATA_FOR_CITY``, and final at once.  Places are
    compared as exact text; a NULL city or country isn't asked for.  At most ``parallel`` calls run at once.

    Columns named in ``details`` reach the service with each call; equal places must agree in them.
    ``known`` is a folder of answers that outlives the run: places answered there aren't asked for again
    (after a ``FETCH_ERROR`` they are), and new answers are added.

    Only the loss of a task in the middle of its work makes Spark repeat that task's calls.
    """
    spark = places.sparkSession
    keys = places.filter("city is not null and country is not null").select(*PLACE_KEY, *details)
    keys = keys.groupBy(*PLACE_KEY).agg(*[F.any_value(c).alias(c) for c in details]) if details else keys.distinct()
    folder = known or os.path.join(new_work_dir(spark, "answers"), "answers")

    def stored() -> DataFrame:
        """One answer per place: a failure gives way to an answer that a later run got."""
        rows = spark.read.schema(ANSWERS).parquet(folder)
        best = rows.groupBy(*PLACE_KEY).agg(F.min(F.struct((F.col("status") == FETCH_ERROR).alias("failed"), "calls", "status",
                                                           "population")).alias("a"))
        return best.select(*PLACE_KEY, "a.calls", "a.status", "a.population")

    asked = keys
    if path_exists(spark, folder):
        asked = keys.join(stored().filter(F.col("status") != FETCH_ERROR), PLACE_KEY, "left_anti")
    _answers(asked, service, max_calls, delay, parallel).write.mode("append").parquet(folder)
    return stored().join(keys.select(*PLACE_KEY), PLACE_KEY, "left_semi") if known else spark.read.schema(ANSWERS).parquet(folder)
