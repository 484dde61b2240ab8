"""Intermediate tables, row keys and batch helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.session import new_work_dir

# A word is a run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
# Keys are told apart by this many hash values before a join; each task holds those in use.
SLOTS = 1 << 20


def stage(df: DataFrame, label: str, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back, if given in another ``session``.

    This cuts the lineage, so lost executors re-read files instead of recomputing, and gives
    the planner true sizes: a table is broadcast only if its files are small enough.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return (session or spark).read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_row_key(docs: DataFrame, label: str, by: str | None = None) -> tuple[DataFrame, str]:
    """``docs`` staged with a unique number per row, and that column's name.

    Ids may be null or repeated; the row number tells such rows apart in later joins.  With the
    column ``by``, numbers rise with it, null last.
    """
    name = free_name(docs, "_row")
    if by:
        docs = docs.orderBy(F.col(by).asc_nulls_last())
    return stage(docs.withColumn(name, F.monotonically_increasing_id()), label), name


def with_possible_keys(rows: DataFrame, key: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys`` (one column of the same type), and few others; with ``left_anti`` all the rest.

    It spares a join most rows without a partner before they are shuffled, long texts above all.  The list
    that every task holds has at most ``SLOTS`` numbers; with very many keys more rows are let through.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS))
    used = keys.select(slot(keys[keys.columns[0]]).alias("_slot")).distinct()
    return rows.join(F.broadcast(used), slot(rows[key]) == used["_slot"], how)


def without_keys(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose ``key`` is in ``dropped`` (that column, staged).  Only rows that may go are shuffled."""
    may_go = with_possible_keys(rows, key, dropped).join(dropped, key, "left_anti").select(*[F.col(f"`{c}`") for c in rows.columns])
    return with_possible_keys(rows, key, dropped, "left_anti").unionAll(may_go)


def read_documents(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def pieces(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into row slices whose ``column`` holds about ``limit`` bytes each, so a
    batch of very long texts is never expanded in memory at once."""
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = size = 0
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield batch.slice(start)
