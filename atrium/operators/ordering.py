"""Order-dependent helpers that stay distributed.

* :func:`with_position` numbers rows 1..n in a total order without a global window: a
  range-partitioned sort, then per-partition offsets (one small row per partition,
  broadcast back).  The sorted data is checkpointed so both passes see the same rows.
* :func:`top_k_per_group` ranks the top rows of every group in two stages: first within
  salted sub-groups, then among the few survivors, so a group holding a third of the rows
  is never sorted by one task.
* :func:`exact_quantiles` reads interpolated quantiles from positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atrium.session import checkpoint_root


def _sort_cols(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order`` (which should be total)."""
    checkpoint_root(df.sparkSession)
    return numbered(with_places(df.orderBy(*_sort_cols(order))).checkpoint(eager=True), name)


def with_places(df: DataFrame) -> DataFrame:
    """``df`` with each row's partition and place, for :func:`numbered` once the rows are stored."""
    return df.withColumns({"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})


def numbered(stored: DataFrame, name: str, first: int = 1) -> DataFrame:
    """Number stored rows (see :func:`with_places`) from ``first`` without gaps, in their order."""
    per_part = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    # One row per partition of the sorted data: a size bound that does not grow with rows.
    joined = stored.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    pos = (F.col("_offset") + (F.col("_mono") - F.col("_first")) + first).cast("bigint")
    return joined.withColumn(name, pos).drop("_pid", "_mono", "_first", "_offset")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, tie_key: str,
                    name: str = "rank", salt_buckets: int | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k without gaps.

    Stage one keeps the top ``k`` inside each (group, salt) sub-group, where the salt is a
    hash of ``tie_key``; stage two ranks at most ``k * salt_buckets`` candidates per group.
    By default there are as many salt buckets as input partitions (at least 64), so a
    stage-one sort never sees much more than one partition's share of a group.
    """
    buckets = salt_buckets or max(64, df.rdd.getNumPartitions())
    salt = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    stage2 = stage1.withColumn(name, F.row_number().over(w2)).filter(F.col(name) <= k)
    return stage2.drop("_salt", "_r1").withColumn(name, F.col(name).cast("int"))


def exact_quantiles(df: DataFrame, column: str, qs: list[float]) -> dict[float, float | None]:
    """Quantiles of the non-NULL values of ``column`` by linear interpolation between the
    closest ranks (position q * (n - 1), 0-based, ascending).  Only the needed ranks
    reach the driver."""
    # The row id breaks ties, so the range partitioner can split a value held by many rows.
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull()).withColumn(
        "_tie", F.monotonically_increasing_id())
    n = values.count()
    if n == 0:
        return {q: None for q in qs}
    wanted = {}
    for q in qs:
        pos = q * (n - 1)
        lo = int(pos)
        hi = min(lo + 1, n - 1)
        wanted[q] = (lo, hi, pos - lo)
    ranks = sorted({r for lo, hi, _ in wanted.values() for r in (lo, hi)})
    positioned = with_position(values, ["v", "_tie"], "_pos")
    picked = {int(r["_pos"]) - 1: r["v"] for r in
              positioned.filter(F.col("_pos").isin([r + 1 for r in ranks])).collect()}
    out = {}
    for q, (lo, hi, frac) in wanted.items():
        out[q] = picked[lo] + (picked[hi] - picked[lo]) * frac
    return out
