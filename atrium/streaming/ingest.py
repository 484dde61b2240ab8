"""Continuous extraction of attendance records from landed API responses.

Each micro-batch unwraps the HTML of its responses, keeps per page the newest response
with HTML, and accepts it only when it is newer (fetched_at, then response_id) than the
version already accepted for that page.  Accepted versions and their records are written
under a folder per micro-batch, overwritten on replay, so a restart neither loses nor
repeats records.  The records table is read through the accepted versions: a page's
records are those of its latest accepted version, so a newer fetch replaces them and an
older fetch arriving later changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atrium.operators import extraction
from atrium.session import path_exists
from atrium.streaming.source import landed_files
from atrium.sources.tables import API_RESPONSES, nullable

VERSION = ["page_id", "fetched_at", "response_id"]


def _versions(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame | None:
    path = os.path.join(out_dir, "versions")
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if before_batch is not None:
        df = df.filter(F.col("batch") < before_batch)
    return df


def _latest_versions(versions: DataFrame) -> DataFrame:
    best = versions.groupBy("page_id").agg(F.max(F.struct("fetched_at", "response_id")).alias("v"))
    return best.select("page_id", F.col("v.fetched_at").alias("fetched_at"),
                       F.col("v.response_id").alias("response_id"))


def process_batch(batch: DataFrame, batch_id: int, out_dir: str,
                  pattern: str = extraction.DEFAULT_PATTERN,
                  required: tuple[str, ...] = extraction.DEFAULT_REQUIRED) -> None:
    """Accept the newer page versions of one micro-batch and write their records."""
    spark = batch.sparkSession
    latest = extraction.latest_page_response(extraction.api_payload_html(batch))
    known = _versions(spark, out_dir, before_batch=batch_id)
    if known is not None:
        current = _latest_versions(known).select(
            "page_id", F.struct("fetched_at", "response_id").alias("_known"))
        latest = latest.join(current, "page_id", "left").filter(
            F.col("_known").isNull() | (F.struct("fetched_at", "response_id") > F.col("_known"))).drop("_known")
    accepted = latest.withColumn("batch", F.lit(batch_id))
    staged = os.path.join(out_dir, "_accepted", f"batch={batch_id}")
    accepted.write.mode("overwrite").parquet(staged)
    accepted = spark.read.parquet(staged).withColumn("batch", F.lit(batch_id))
    chosen = extraction.chosen_tables(extraction.page_tables(accepted), pattern)
    records = extraction.html_table_records(chosen, required)
    versions = accepted.select(*VERSION)
    with_version = records.join(versions, "page_id")
    with_version.write.mode("overwrite").parquet(os.path.join(out_dir, "records", f"batch={batch_id}"))
    versions.write.mode("overwrite").parquet(os.path.join(out_dir, "versions", f"batch={batch_id}"))


def run_response_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every response file landed in ``source_dir`` (parquet), then stop.

    Uses an available-now trigger, so a rerun with the same checkpoint only processes
    files that arrived since.
    """
    stream = landed_files(spark, nullable(API_RESPONSES), source_dir, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


RECORDS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("missing_required", T.ArrayType(T.StringType())),
])


def latest_compaction(spark: SparkSession, out_dir: str) -> tuple[str, int] | None:
    """Path and last batch of the newest finished compaction, if any."""
    root = os.path.join(out_dir, "compacted")
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append((int(name.split("=")[1].split("-")[0]), name))
    if not done:
        return None
    last, name = max(done)
    return os.path.join(root, name), last


def compaction_path(out_dir: str, last: int) -> str:
    """A new folder for a compaction up to batch ``last``, so that one stopped earlier isn't in the way."""
    return os.path.join(out_dir, "compacted", f"upto={last}-{uuid.uuid4().hex[:12]}")


def _current_with_versions(spark: SparkSession, out_dir: str) -> DataFrame | None:
    versions = _versions(spark, out_dir)
    if versions is None:
        return None
    latest = _latest_versions(versions)
    records = spark.read.parquet(os.path.join(out_dir, "records"))
    compaction = latest_compaction(spark, out_dir)
    if compaction is not None:
        path, last = compaction
        base = spark.read.parquet(path)
        records = base.unionByName(records.filter(F.col("batch") > last), allowMissingColumns=True)
    return records.join(latest, VERSION, "left_semi")


def compact_records(spark: SparkSession, out_dir: str) -> str | None:
    """Write the current records (each page's latest accepted version) as one folder.

    Later reads start from the newest compaction and add only the micro-batches after it, so
    superseded records stop being read.  Earlier folders are left in place.  Without new batches
    nothing is written.
    """
    versions = _versions(spark, out_dir)
    if versions is None:
        return None
    last = versions.agg(F.max("batch").alias("b")).first()["b"]
    done = latest_compaction(spark, out_dir)
    if done is not None and done[1] == last:
        return done[0]
    path = compaction_path(out_dir, last)
    _current_with_versions(spark, out_dir).drop("batch").write.parquet(path)
    return path


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current records: per page, those of its latest accepted response."""
    current = _current_with_versions(spark, out_dir)
    if current is None:
        return spark.createDataFrame([], RECORDS_SCHEMA)
    return current.select(*[F.col(f.name).cast(f.dataType) for f in RECORDS_SCHEMA.fields])
