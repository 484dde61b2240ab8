"""Keeping each lookup query's current result up to date from the service log.

Rows arrive in logged_at order, some days late and some twice.  The stream is grouped by
query text and ``applyInPandasWithState`` keeps, per query, only the attempts that can
still matter: the latest sequence start and the attempts requested at or after it (a
handful of rows).  Each update emits the query's current result; the results table keeps
one row per query and micro-batch, and the current result is the one of the last batch.

Lateness needs no watermark here: an attempt-1 row that arrives late but is older than the
kept start belongs to an older sequence and changes nothing, and a newer one replaces the
start.  Duplicates are dropped by request_id inside the state.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from atrium.session import ship_package
from atrium.streaming.ingest import compaction_path, latest_compaction
from atrium.streaming.source import landed_files
from atrium.sources.tables import LOOKUP_ATTEMPTS, nullable

MAX_ATTEMPTS = 3

STATE_SCHEMA = T.StructType([
    T.StructField("request_id", T.ArrayType(T.LongType())),
    T.StructField("attempt", T.ArrayType(T.IntegerType())),
    T.StructField("requested_us", T.ArrayType(T.LongType())),
    T.StructField("outcome", T.ArrayType(T.StringType())),
    T.StructField("population", T.ArrayType(T.LongType())),
])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("sequence_start_us", T.LongType()),
    T.StructField("attempts_used", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("population", T.LongType()),
])


def _decide(rows: list[tuple]) -> tuple | None:
    """(start_us, attempts_used, status, population) from the attempts of one query, or None."""
    starts = [r for r in rows if r[1] == 1]
    if not starts:
        return None
    start = max(starts, key=lambda r: (r[2], r[0]))
    seq = [start] + [r for r in rows if 1 < r[1] <= MAX_ATTEMPTS and r[2] >= start[2]]
    final = sorted((r for r in seq if r[3] in ("ok", "no_population")), key=lambda r: (r[1], r[2], r[0]))
    if not final:
        return start[2], len(seq), "FETCH_ERROR", None
    d = final[0]
    if d[3] == "ok" and d[4] is not None and d[4] > 0:
        return start[2], len(seq), "OK", int(d[4])
    return start[2], len(seq), "NO_DATA_FOR_CITY", None


def _prune(rows: list[tuple]) -> list[tuple]:
    """Keep the latest start and the attempts requested at or after it (all rows if no start)."""
    starts = [r for r in rows if r[1] == 1]
    if not starts:
        return rows
    start = max(starts, key=lambda r: (r[2], r[0]))
    return [r for r in rows if r is start or (r[1] != 1 and r[2] >= start[2])]


def update_query_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge new attempts of one query into its kept attempts and emit its current result."""
    rows: dict[int, tuple] = {}
    if state.exists:
        ids, attempts, times, outcomes, pops = state.get
        for r in zip(ids, attempts, times, outcomes, pops):
            rows[int(r[0])] = (int(r[0]), int(r[1]), int(r[2]), r[3], None if pd.isna(r[4]) else int(r[4]))
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            pop = None if pd.isna(r.population) else int(r.population)
            rows[int(r.request_id)] = (int(r.request_id), int(r.attempt), int(r.requested_us), r.outcome, pop)
    kept = _prune(list(rows.values()))
    state.update(([r[0] for r in kept], [r[1] for r in kept], [r[2] for r in kept], [r[3] for r in kept],
                  [r[4] for r in kept]))
    decided = _decide(kept)
    if decided is None:
        return
    yield pd.DataFrame([{"query": key[0], "sequence_start_us": decided[0], "attempts_used": decided[1],
                         "status": decided[2], "population": decided[3]}])


def run_lookup_outcomes(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every lookup-log file landed in ``source_dir`` (parquet), then stop."""
    ship_package(spark)
    stream = landed_files(spark, nullable(LOOKUP_ATTEMPTS), source_dir, max_files_per_trigger)
    attempts = stream.select("query", "request_id", "attempt",
                             F.unix_micros("requested_at").alias("requested_us"), "outcome", "population")
    updates = attempts.groupBy("query").applyInPandasWithState(
        update_query_state, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(out_dir, "results", f"batch={batch_id}"))

    query = (updates.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def _results(spark: SparkSession, out_dir: str) -> DataFrame:
    results = spark.read.parquet(os.path.join(out_dir, "results"))
    compaction = latest_compaction(spark, out_dir)
    if compaction is None:
        return results
    path, last = compaction
    return spark.read.parquet(path).unionByName(results.filter(F.col("batch") > last))


def _latest_per_query(results: DataFrame) -> DataFrame:
    last = results.groupBy("query").agg(F.max(F.struct("batch", "sequence_start_us", "attempts_used", "status",
                                                       "population")).alias("r"))
    return last.select("query", F.col("r.batch").alias("batch"), F.col("r.sequence_start_us").alias("sequence_start_us"),
                       F.col("r.attempts_used").alias("attempts_used"), F.col("r.status").alias("status"),
                       F.col("r.population").alias("population"))


def compact_outcomes(spark: SparkSession, out_dir: str) -> str:
    """Write each query's current result once, so later reads skip older micro-batches.

    Without new batches nothing is written.
    """
    latest = _latest_per_query(_results(spark, out_dir))
    last = latest.agg(F.max("batch").alias("b")).first()["b"]
    done = latest_compaction(spark, out_dir)
    if done is not None and done[1] == last:
        return done[0]
    path = compaction_path(out_dir, last)
    latest.write.parquet(path)
    return path


def current_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per query: the result emitted by the last micro-batch that touched it."""
    latest = _latest_per_query(_results(spark, out_dir))
    return latest.select("query", F.timestamp_micros(F.col("sequence_start_us")).alias("sequence_start"),
                         "attempts_used", "status", "population")


__all__ = ["compact_outcomes", "current_outcomes", "run_lookup_outcomes", "update_query_state"]
