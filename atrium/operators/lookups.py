"""Rebuilding place-lookup results from the lookup service's call log.

Each query text is retried up to three times.  A sequence starts at an attempt-1 call;
later attempts of the query belong to the latest start at or before their request time.
The current result of a query comes from its latest sequence: the first of attempts 1-3
whose outcome is final (``ok`` or ``no_population``) decides; ``error`` and ``no_result``
are retried failures, and a sequence without a final outcome is a ``FETCH_ERROR``.

The plan is two aggregations and one join on the query text, with no window: a hot query
(the same city looked up many times) is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.enrichment import FETCH_ERROR, NO_DATA_FOR_CITY, OK

MAX_ATTEMPTS = 3
ATTEMPT_COLUMNS = ["request_id", "query", "attempt", "requested_at", "outcome", "population"]


def latest_sequence_starts(attempts: DataFrame) -> DataFrame:
    """Per query, the attempt-1 call that starts its latest sequence."""
    starts = attempts.filter(F.col("attempt") == 1).groupBy("query").agg(
        F.max(F.struct("requested_at", "request_id")).alias("s"))
    return starts.select("query", F.col("s.requested_at").alias("sequence_start"),
                         F.col("s.request_id").alias("start_request_id"))


def sequence_results(attempts: DataFrame, starts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Result per query from its latest sequence; repeated deliveries may be present."""
    tries = attempts.filter(F.col("attempt").between(1, max_attempts))
    joined = tries.join(starts, "query")
    in_sequence = (
        ((F.col("attempt") == 1) & (F.col("request_id") == F.col("start_request_id")))
        | ((F.col("attempt") > 1) & (F.col("requested_at") >= F.col("sequence_start")))
    )
    final = F.col("outcome").isin("ok", "no_population")
    # Repeated deliveries are equal rows; only the rows of each latest sequence are
    # de-duplicated, a small part of the log.
    seq = joined.filter(in_sequence).select(*ATTEMPT_COLUMNS, "sequence_start").distinct()
    per_query = seq.groupBy("query").agg(
        F.any_value("sequence_start").alias("sequence_start"),
        F.count(F.lit(1)).cast("int").alias("attempts_used"),
        F.min(F.when(final, F.struct("attempt", "requested_at", "request_id", "outcome", "population")))
        .alias("d"),
    )
    decided_ok = (F.col("d.outcome") == "ok") & (F.col("d.population") > 0)
    status = (F.when(F.col("d").isNull(), F.lit(FETCH_ERROR))
              .when(decided_ok, F.lit(OK))
              .otherwise(F.lit(NO_DATA_FOR_CITY)))
    return per_query.select(
        "query", "sequence_start", "attempts_used", status.alias("status"),
        F.when(decided_ok, F.col("d.population")).alias("population"),
    )


def replay_lookup_attempts(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per query text: its latest sequence's start, attempts used, status and population.

    A repeated delivery cannot change a maximum, so the sequence starts are found on the raw
    log; de-duplication happens inside :func:`sequence_results` on the sequence rows only.
    """
    calls = attempts.select(*ATTEMPT_COLUMNS)
    return sequence_results(calls, latest_sequence_starts(calls), max_attempts)
