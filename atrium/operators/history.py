"""The history of every museum's yearly count: which count was known at what time.

A series is (name, city, country, visitors_year).  Its observations are kept, since a batch that lands
late can split a version in two.  Each update works out the versions of the series it touches
anew and writes them under its own number; a series' history is what its latest update wrote.  So
nothing stored is rewritten, and series that a batch doesn't name cost nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atrium.session import path_exists

SERIES = ["name", "city", "country", "visitors_year"]
ARRIVAL = ["landed_at", "batch_id", "src_order"]
# Series are dealt into this many folders by hash, so an update reads only the folders it touches.
BUCKETS = 64


def versions_of(observations: DataFrame) -> DataFrame:
    """Versions of each series: version (from 1), visitors_count, valid_from, valid_to (NULL for the current one).

    Of rows with one ``landed_at`` the last by batch and position counts.  A version starts wherever the count
    differs from the one before.  Repeated rows change nothing.
    """
    counting = observations.groupBy(*SERIES, "landed_at").agg(
        F.max(F.struct("batch_id", "src_order", "visitors_count")).alias("o")).select(
        *SERIES, "landed_at", F.col("o.visitors_count").alias("visitors_count"))
    by_time = Window.partitionBy(*SERIES).orderBy("landed_at")
    starts = counting.withColumn("_before", F.lag("visitors_count").over(by_time)).filter(
        F.col("_before").isNull() | (F.col("_before") != F.col("visitors_count")))
    return starts.select(*SERIES, F.row_number().over(by_time).alias("version"), "visitors_count",
                         F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_time).alias("valid_to"))


class AttendanceHistory:
    """``observations`` and ``versions`` below ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, name: str) -> DataFrame | None:
        path = os.path.join(self.root, name)
        return self.spark.read.parquet(path) if path_exists(self.spark, path, "_SUCCESS") else None

    def _append(self, rows: DataFrame, name: str) -> None:
        bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64(*SERIES), F.lit(BUCKETS)))
        bucketed.hint("rebalance", F.col("bucket")).write.mode("append").partitionBy("bucket").parquet(os.path.join(self.root, name))

    def update(self, valid: DataFrame) -> None:
        """Add valid landed rows in any order; a run that was stopped is simply repeated."""
        rows = valid.select(*SERIES, *ARRIVAL, "visitors_count")
        earlier = self._read("versions")
        number = 1 + ((earlier.agg(F.max("update")).first()[0] or 0) if earlier is not None else 0)
        self._append(rows, "observations")
        touched = rows.select(*SERIES).distinct()
        buckets = [r[0] for r in touched.select(F.pmod(F.xxhash64(*SERIES), F.lit(BUCKETS))).distinct().collect()]
        series = self._read("observations").filter(F.col("bucket").isin(buckets)).join(touched, SERIES, "left_semi")
        self._append(versions_of(series).withColumn("update", F.lit(number)), "versions")

    def versions(self) -> DataFrame:
        """The current history of every series."""
        latest = Window.partitionBy(*SERIES)
        return self._read("versions").withColumn("_latest", F.max("update").over(latest)).filter(
            F.col("update") == F.col("_latest")).select(*SERIES, "version", "visitors_count", "valid_from", "valid_to")
